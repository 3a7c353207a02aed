"""Versioned full-table outputs for batch jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagflow.execution import create_scratch_dir, run_concurrently
from tagflow.sinks.commits import CommitLog

DATABASE_SETTING = "spark.tagflow.database"


class TableStore:
    """A job's output directory, laid out as ``<table>/<version>``.

    A run replaces a table by committing its next version: ``v000001``, ``v000002`` and so on. A failed
    run therefore leaves the table unchanged, and in-flight queries on the old version can finish.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = (output or create_scratch_dir(spark)).rstrip("/")

    def exists(self, name: str) -> bool:
        return bool(self._versions(name).numbers())

    def location(self, name: str) -> str:
        """Return the path of a table's current version."""
        commit_log = self._versions(name)
        versions = commit_log.numbers()
        if not versions:
            raise FileNotFoundError(f"no table {name} in {self.output}")
        return commit_log.location(versions[-1])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def add_version(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a table's next version with ``write_fn`` and return the committed path."""
        commit_log = self._versions(name)
        next_version = max(commit_log.numbers(), default=0) + 1
        commit_log.write(next_version, write_fn)
        return commit_log.location(next_version)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table and return the written rows."""
        writer = df.write.format(file_format)
        location = self.add_version(
            name, partial(writer.save, partitionBy=partition_by or None)
        )
        return self.spark.read.load(location, file_format, df.schema)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace several tables concurrently and return them in argument order."""
        return run_concurrently(
            self.spark, *[partial(self.write, *table) for table in tables.items()]
        )

    def write_named(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and register it as a temporary view with the same name.

        The view is session-scoped. If ``spark.tagflow.database`` is set, the table is also
        registered in that database as an external table pointing to the current version.
        """
        written_df = self.write(name, df)
        if database := self.spark.conf.get(DATABASE_SETTING, None):
            qualified_name = f"{database}.{name}"
            location = self.location(name)
            if self.spark.catalog.tableExists(qualified_name):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {{location}}",
                    location=location,
                )
            else:
                self.spark.catalog.createTable(
                    qualified_name, location, "parquet", written_df.schema
                )
        return register_temp_view(name, written_df)

    def _versions(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.output}/{name}", "v")


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register a DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_query_view(
    spark: SparkSession, name: str, query: str, table: str
) -> DataFrame:
    """Register a query over ``{table}`` as a temporary view, and as a persistent view if a database is configured."""
    if database := spark.conf.get(DATABASE_SETTING, None):
        catalog_query = query.format(table=f"{database}.{table}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {catalog_query}")
    return register_temp_view(name, spark.sql(query.format(table=table)))
