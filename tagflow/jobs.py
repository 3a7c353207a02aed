"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagflow.plans import (
    anomalies,
    audits,
    block_risk,
    estimates,
    feeds,
    groups,
    history,
    merchants,
    monthly_merge,
    plates,
    quarantine,
    status,
    tags,
    wire,
)
from tagflow.streaming import apps, change_feed, merchant_app, monitoring, roster_app
from tagflow.streaming import groups as stream_groups
from tagflow.streaming import status as stream_status
from tagflow.streaming import tables as stream_tables

_MODULES = (
    *(merchants, tags, groups, status, monthly_merge, history, plates),
    *(feeds, wire, quarantine, audits, estimates, block_risk, anomalies),
    *(
        apps,
        roster_app,
        merchant_app,
        stream_tables,
        stream_groups,
        stream_status,
        change_feed,
        monitoring,
    ),
)

# A job is a public function whose first two parameters are a Spark session and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    and inspect.signature(function).return_annotation is DataFrame
}


def is_streaming(job: Callable[..., DataFrame]) -> bool:
    return "run" in inspect.signature(job).parameters
