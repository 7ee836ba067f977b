"""Hashed features of texts, their counts over a corpus, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.llm.words import Texts, text_chunks
from parlor.operators.skew import split_join

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_GRAM_BASE = 0x9E3779B1


def gram_buckets(data: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Hash bucket, of 2 ** bits, of the ``length`` bytes from each position on."""
    count = max(0, len(data) - length + 1)
    value = np.zeros(count, dtype=np.uint32)
    for i in range(length):
        value = value * np.uint32(_GRAM_BASE) + data[i : i + count]
    value ^= value >> np.uint32(15)
    return (value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


def gram_counts(texts: Texts, length: int) -> np.ndarray:
    """How many runs of ``length`` bytes each text has."""
    return np.maximum(np.diff(texts.offsets) - length + 1, 0)


def gram_sums(texts: Texts, length: int, values: np.ndarray) -> np.ndarray:
    """Per text, the sum of ``values``, given for each run of ``length`` bytes; runs that leave a text don't count."""
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    begin = np.minimum(texts.offsets[:-1], len(values))
    return running[begin + gram_counts(texts, length)] - running[begin]


def inner_grams(texts: Texts, length: int) -> np.ndarray:
    """Marks the runs of ``length`` bytes that lie in one text."""
    inside = np.ones(max(0, len(texts.data) - length + 1), dtype=bool)
    for back in range(1, length):
        at = texts.offsets[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def count_buckets(rows: DataFrame, buckets: Callable[[Texts], tuple[np.ndarray, np.ndarray]], size: int) -> dict[str, np.ndarray]:
    """Feature counts over all ``rows`` (label string, text), by label.

    ``buckets`` gives, for some texts, a bucket below ``size`` for every feature and the index
    of its text. Each task adds up its own counts first, so at most ``size`` numbers a label
    and task are shuffled and ``size`` a label reach the driver, however large the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            names, codes = labels.dictionary.to_pylist(), labels.indices.to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column("text")):
                found, owner = buckets(chunk)
                own = codes[chunk.first_row : chunk.first_row + chunk.rows]
                for code in np.unique(own):
                    mine = found if (own == code).all() else found[(own == code)[owner]]
                    totals.setdefault(names[code], np.zeros(size, dtype=np.int64))
                    totals[names[code]] += np.bincount(mine, minlength=size)
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"label": pa.array([name] * len(at), pa.string()), "bucket": at, "n": counts[at]})

    counted = rows.where("label is not null").select("label", "text").mapInArrow(run, "label string, bucket bigint, n bigint")
    table = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = {}
    for label, own in table.groupby("label"):
        totals[label] = np.zeros(size)
        totals[label][own["bucket"].to_numpy()] = own["n"]
    return totals


def sampled_by_label(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows of each label, or all if it has fewer: those whose key hashes lowest.

    A new column, ``weight``, says how many rows of its label each one stands for.
    """
    share = F.least(F.lit(1.0), F.lit(limit) / F.count(F.lit(1)))
    shares = rows.groupBy("label").agg(share.alias("_share"))  # one row a label
    lowest = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < F.col("_share") * (1 << 30)
    return rows.join(F.broadcast(shares), "label").where(lowest).select(*rows.columns, (1 / F.col("_share")).alias("weight"))


ID_BITS = 1 << 25  # size of the map below: 4 MB, however many ids there are


def possibly_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be among ``ids``: all that are, and some others.

    A map with one bit for every hash value is sent to the rows, so they are thinned out
    where they are read, before an exact join moves them. Its size is fixed; the more ids
    there are, the more other rows it lets through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(ID_BITS)) + 1
    maps = ids.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_map")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_part")
    return placed.where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(*rows.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Texts (label string, text) of the documents with a non-null value in ``labels[column]``.

    A document labelled several times has its greatest label. With a ``limit``, about as many
    of each label are taken, so that a rare one is not lost, and a column ``weight`` says how many
    documents each stands for. Sampled labels are sent to the documents, whose texts need no
    shuffle; ``limit`` bounds what is sent for each of a few labels. Without a limit
    labels and texts are joined by shuffles at every size, and only texts that are likely
    to have a label are moved.
    """
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(column).cast("string").alias("label"))
    if limit is None:
        texts = possibly_among(docs.select("doc_id", "text"), known, "doc_id")
        found = split_join(texts, known.hint("merge"), "doc_id").select("label", "text")
        # Counts are added up in each task, so fewer, longer tasks leave less to shuffle.
        return found.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_by_label(known, "doc_id", limit)), "doc_id").select("label", "text", "weight")
