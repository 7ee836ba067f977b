"""Output tables of the jobs: raw snapshots, gold tables, exports and step markers.

A store is a folder on shared storage. Tables are replaced whole (a Spark write
commits per job, so readers never see half a table), the cache layer is only
appended to, and step markers let a stopped run resume after its last finished step.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.sources.tables import read_if_present, read_optional


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, parts: list[str] | None = None) -> DataFrame:
        """Overwrite a table, in a folder for each value of ``parts`` if given, and return it read back from storage."""
        df.write.mode("overwrite").partitionBy(*parts or []).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return read_optional(self.spark, self.path(name), schema)

    def export_csv(self, df: DataFrame, name: str) -> str:
        """Write a CSV with a header; values keep their surrounding whitespace."""
        path = self.path(name)
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        return path

    def mark_done(self, step: str, report: dict) -> None:
        payload = json.dumps(report, sort_keys=True, default=str)
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(step).alias("step"), F.lit(payload).alias("report"))
        marker.write.mode("overwrite").parquet(self.path(f"_steps/{step}"))

    def done(self, step: str) -> dict | None:
        marker = read_if_present(self.spark, self.path(f"_steps/{step}"), "step string, report string")
        rows = marker.collect() if marker is not None else []
        return json.loads(rows[0]["report"]) if rows else None

    def step(self, name: str, body: Callable[[], dict]) -> dict:
        """Run ``body`` unless the step is finished; returns its report, the stored one if so."""
        report = self.done(name)
        if report is None:
            report = body()
            self.mark_done(name, report)
        return report
