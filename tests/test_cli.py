"""Test the command-line interface."""

import pytest

from tagflow.cli import COMMANDS, main
from tagflow.sinks.tables import TableStore
from tests.support import land_tables, make_merchant, make_tag, collect_sorted_tuples

LOCATION_OPTIONS = ["--merchants", "--tags", "--output", "--checkpoint"]


def test_every_command_prints_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["rekey_app", "status_app", "roster_app"])
@pytest.mark.parametrize("missing", LOCATION_OPTIONS)
def test_apps_require_all_location_options(capsys, job, missing):
    args = [f"{flag}=somewhere" for flag in LOCATION_OPTIONS if flag != missing]
    with pytest.raises(SystemExit):
        main([job, *args])
    assert f"required: {missing}" in capsys.readouterr().err


def test_report_is_written_to_table_named_after_job(spark, tmp_path):
    data_dir = land_tables(
        tmp_path / "data",
        merchant_log=[make_merchant(0, 1), make_merchant(5, 2)],
        tag_log=[make_tag(0, 7)],
    )
    main(
        [
            "tag_status_as_of",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--moment",
            "2024-01-01T00:03",
        ]
    )
    assert collect_sorted_tuples(
        TableStore(spark, str(tmp_path)).read("tag_status_as_of"), "id", "cod_ec"
    ) == [(7, 121)]


def test_batch_files_option_limits_micro_batch_size(spark, tmp_path):
    for offset in (1, 2):
        data_dir = land_tables(
            tmp_path / "data", merchant_log=[make_merchant(offset, 1, flag=offset % 2)]
        )
    location_args = [
        f"--data={data_dir}",
        f"--output={tmp_path}/output",
        f"--checkpoint={tmp_path}/checkpoint",
    ]
    main(["stream_enabled_by_group", *location_args, "--batch-files=1"])
    changes_df = spark.read.parquet(f"{tmp_path}/output/enabled_by_group/changes")
    assert collect_sorted_tuples(changes_df, "seq", "op") == [(1, "U"), (2, "D")]
