"""Documents dealt to shards of equal bytes by sampled splitters.

Documents are put in the order of a 64-bit key: the hash of the text above, that of the whole
row below, so that equal texts stand together. A sample of keys, drawn in proportion to each
document's share of all bytes and rows, gives the quantiles that cut this order into many
ranges. Ranges are then measured exactly; one that is overfull, such as a text that a third
of all documents share, is sampled again on its own and subdivided. Every range is sorted in
a task of its own, and running totals over all ranges tell each document's place in the whole
order, from which its shard and its slot there follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import read_documents
from parlor.session import materialize

SHARDS = 8
RANGES = 512  # at least; a sorted range holds about RANGE_ROWS rows on larger tables
RANGE_ROWS = 1 << 18
SAMPLE = 32  # keys drawn for each range
OVERFULL = 2  # times the mean share of a range
GROUP_SHARE = 32  # equal texts stay in one shard unless they fill more than this part of one

_TEXT_HALF = -(1 << 32)


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def _drawn(rows: DataFrame, ranges: float) -> np.ndarray:
    """Sorted keys, each as often as it was drawn: about SAMPLE for each of ``ranges``, whatever the number of rows."""
    even = F.pmod(F.xxhash64("key", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("share") * (SAMPLE * ranges) + even)
    sample = rows.select("key", times.alias("times")).where("times > 0").toPandas()
    return np.sort(np.repeat(sample["key"].to_numpy(np.int64), sample["times"].to_numpy(np.int64)))


def _splitters(keys: np.ndarray) -> np.ndarray:
    """Quantiles of the sample; a text in which a single one falls isn't cut, one with more has ranges of its own."""
    cuts = keys[SAMPLE // 2 :: SAMPLE]
    texts, counts = np.unique(cuts & _TEXT_HALF, return_counts=True)
    large = texts[counts > 1]
    after = large[large < np.iinfo(np.int64).max + _TEXT_HALF] - _TEXT_HALF
    return np.unique(np.concatenate([texts, after, cuts[np.isin(cuts & _TEXT_HALF, large)]]))


def _ranged(rows: DataFrame, splitters: np.ndarray, begins: np.ndarray | None = None) -> DataFrame:
    """The rows with the number of their range and, if given, the bytes before that range."""
    sent = rows.sparkSession.sparkContext.broadcast((splitters, begins))  # two numbers a range

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, before = sent.value
        for batch in batches:
            at = np.searchsorted(own, batch.column("key").to_numpy(), side="right")
            start = np.zeros(len(at), dtype=np.int64) if before is None else before[0][at]
            first = np.zeros(len(at), dtype=np.int64) if before is None else before[1][at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(at.astype(np.int64)), pa.array(start), pa.array(first)], [*batch.schema.names, "range", "bytes_before", "rows_before"]
            )

    numbers = [T.StructField(c, T.LongType()) for c in ("range", "bytes_before", "rows_before")]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *numbers]))


def _measured(slim: DataFrame, splitters: np.ndarray) -> np.ndarray:
    """Bytes and rows of every range."""
    sums = _ranged(slim, splitters).groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toPandas()
    found = np.zeros((2, len(splitters) + 1), dtype=np.int64)
    found[:, sums["range"]] = sums[["size", "n"]].to_numpy().T
    return found


def shard(rows: DataFrame, shards: int = SHARDS, size: Column | None = None, group: Column | None = None) -> DataFrame:
    """The rows with two more columns: shard, from 0, and slot, gapless from 0 in each shard.

    ``size`` is what the shards hold equal amounts of (a positive integer), by default the
    bytes of ``text`` and one more; ``group`` is a hash that equal texts share, by default of
    ``text``. Equal texts stay in one shard unless they fill more than a 32nd of one; shards
    differ by no more than that and one document. A null text counts as an empty one.
    Columns called shard or slot are replaced. The same rows always get the same places; rows
    that are equal in every column are interchangeable. An empty table stays empty.
    """
    size = text_bytes(F.col("text")) + 1 if size is None else size
    group = F.xxhash64(F.coalesce("text", F.lit(""))) if group is None else group
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rest = F.struct(*columns)
    key = group.bitwiseAND(_TEXT_HALF).bitwiseOR(F.xxhash64(rest).bitwiseAND((1 << 32) - 1))
    keyed = materialize(rows.select(rest.alias("rest"), size.cast("bigint").alias("size"), key.alias("key")))
    total, n = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    if not n:
        return rows.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    slim = keyed.select("key", "size", (F.col("size") / total / 2 + F.lit(0.5 / n)).alias("share"))
    ranges = max(RANGES, n // RANGE_ROWS)
    splitters = _splitters(_drawn(slim, ranges))
    while True:
        sums = _measured(slim.select("key", "size"), splitters)
        share = sums[0] / total / 2 + sums[1] / n / 2
        full = np.flatnonzero((share > OVERFULL / ranges) & (sums[1] > 1))
        inside = _ranged(slim, splitters).where(F.col("range").isin(full.tolist())) if len(full) else None
        more = np.union1d(splitters, _splitters(_drawn(inside, ranges * OVERFULL))) if inside is not None else splitters
        if len(more) == len(splitters):  # what is left over can't be told apart by key
            break
        splitters = more

    begins = np.cumsum(sums, axis=1) - sums
    placed = _ranged(keyed, splitters, begins).withColumn("text_half", F.col("key").bitwiseAND(_TEXT_HALF))
    line = Window.partitionBy("range").orderBy("text_half", "key", F.xxhash64("rest"))
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("begins", F.col("bytes_before") + F.sum("size").over(so_far) - F.col("size"))
    placed = placed.withColumn("place", F.col("rows_before") + F.row_number().over(line) - 1)
    together = Window.partitionBy("range", "text_half")
    whole = F.sum("size").over(together) * (shards * GROUP_SHARE) <= total
    start = F.when(whole, F.min("begins").over(together)).otherwise(F.col("begins"))
    number = F.expr("least(shards - 1, start * shards div total)")
    placed = placed.withColumns({"start": start, "shards": F.lit(shards).cast("bigint"), "total": F.lit(total).cast("bigint")})
    placed = materialize(placed.select("rest", "place", number.cast("int").alias("shard")))
    first = {r["shard"]: r["place"] for r in placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}  # one row a shard
    offset = F.get(F.lit([first.get(i, 0) for i in range(shards)]).cast("array<bigint>"), F.col("shard"))
    return placed.select("rest.*", "shard", (F.col("place") - offset).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write documents as one subfolder a shard, sorted by slot in each file."""
    placed = shard(docs, shards)
    files = F.floor(F.col("slot") / RANGE_ROWS)
    placed.repartition("shard", files).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a split into eight parts of equal bytes."""
    docs = read_documents(spark, tables_dir)
    text = F.coalesce("text", F.lit(""))
    # Only what describes a text travels, not the text.
    slim = docs.select(
        "doc_id", (text_bytes(text) + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = shard(slim, size=F.col("size"), group=F.col("text_hash"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
