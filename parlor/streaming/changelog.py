"""A keyed table maintained by a streaming query through ``foreachBatch``.

Each micro-batch writes the rows whose aggregate changed into its own folder,
``batch=<id>``, replacing that folder if the batch is replayed after a restart, so a
replay neither loses nor repeats rows. The current table is the latest row per key
across batches. Streaming aggregation state keeps the full aggregate per key, so the
latest row of a key is its complete value.

Every ``compact_every`` batches the current table is written whole beside the log, so a
reader needs that table and the batches after it, however long the stream has run. The
batches stay, for jobs that want the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.sources.tables import read_optional


def stream_source(path: str) -> tuple[str, str]:
    """(path, basePath) for the file stream source.

    The file source lists folders. A table landed as a single file is streamed as a
    one-name glob under its parent folder, which then serves as the base path.
    """
    trimmed = path.rstrip("/")
    parent, last = trimmed.rsplit("/", 1)
    if "." in last:
        return f"{parent}/{{{last}}}", parent
    return trimmed, trimmed


class KeyedChangeLog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, compact_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if batch_id % self.compact_every == self.compact_every - 1 and self.compacted() < batch_id:
            self.current().write.mode("overwrite").parquet(self._table(batch_id))
            done = self.spark.createDataFrame([(batch_id,)], "upto bigint").coalesce(1)
            done.write.mode("append").parquet(f"{self.path}_compacted/done")

    def compacted(self) -> int:
        """The last batch that a finished whole table holds, -1 without one."""
        done = read_optional(self.spark, f"{self.path}_compacted/done", "upto bigint")
        return done.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]

    def current(self) -> DataFrame:
        """The latest row per key over all written batches."""
        upto = self.compacted()
        log = read_optional(self.spark, self.path, self.schema + ", batch bigint").where(F.col("batch") > upto)
        if upto >= 0:
            log = log.unionByName(self.spark.read.parquet(self._table(upto)).withColumn("batch", F.lit(upto)))
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def _table(self, upto: int) -> str:
        return f"{self.path}_compacted/upto-{upto}"
