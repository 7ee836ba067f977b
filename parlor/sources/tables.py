"""Access to the landed input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the session's parallelism.

    Per-row parsing and cleaning is CPU-bound; a landed table of one large file with
    one row group would otherwise be parsed by a single task. A table already split
    into enough partitions is returned unchanged.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    return df.repartition(target) if current < target else df


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a Parquet table; None when the path is absent. A table that exists but cannot be read raises."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty table of ``schema`` when the path is absent.

    Only absence counts as empty: a table that exists but cannot be read raises.
    """
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found
