"""Documents drawn so that the sample resembles a target corpus.

A document's importance is the log ratio of its hashed word runs between the target and the
whole corpus, both as counts of a fixed number of buckets. Adding Gumbel noise to it and
taking the highest sums draws documents without replacement in proportion to their importance.
Noise depends on the id alone, so reruns draw the same documents.

Texts are worked on with Arrow kernels, a batch at a time: lower-casing, splitting, flattening
and dictionary encoding. Runs of words are pairs of dictionary numbers, so every distinct run
of a batch is hashed once, and gains are added up in one pass over the batch.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import packed, read_documents, row_key, unpacked
from parlor.llm.words import CHUNK_BYTES
from parlor.operators.skew import split_join
from parlor.session import materialize

BUCKETS = 10_000
MAX_RUN = 1  # words in the longest run that counts as a feature
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII but for digits and small letters


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about CHUNK_BYTES of text each; a single text is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    part = np.cumsum(sizes) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def feature_buckets(texts: pa.Array, max_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``max_run`` words, the row it lies in, and the number of words in each row."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _GAP)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(words, "")
    words, rows = words.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]
    encoded = words.dictionary_encode()
    names = [w.encode() for w in encoded.dictionary.to_pylist()]
    single = encoded.indices.to_numpy().astype(np.int64)
    runs, known = single, names
    buckets, owners = [], []
    for length in range(1, max_run + 1):
        if length > 1:  # a longer run is a known run and the word after it
            runs = runs[:-1] * len(names) + single[length - 1 :]
            distinct, runs = np.unique(runs, return_inverse=True)
            known = [known[a] + b" " + names[b] for a, b in zip(*(x.tolist() for x in np.divmod(distinct, len(names))))] if len(names) else []
        inside = rows[: len(runs)] == rows[length - 1 :]
        hashes = np.array([zlib.crc32(run) % BUCKETS for run in known], dtype=np.int64)
        buckets.append(hashes.take(runs[inside]))
        owners.append(rows[: len(runs)][inside])
        if not len(runs):
            break
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(rows, minlength=len(texts))


def bucket_counts(docs: DataFrame, max_run: int = MAX_RUN) -> np.ndarray:
    """Features of all texts by bucket. Each task sends at most one number a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for piece in _pieces(batch):
                totals += np.bincount(feature_buckets(piece.column("text"), max_run)[0], minlength=BUCKETS)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": at, "n": totals[at]})

    found = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: 1000 times the smoothed log ratio, rounded down."""
    whole, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: (t + 1) * whole / ((s + 1) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the id; ids that are missing share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(even)))


def weigh(docs: DataFrame, target: DataFrame, max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """doc_id, row_key, n_words, n_features, weight and score of every document.

    A null text has no words; without any the weight is 0. Only the column ``text`` of
    ``target`` is read; an empty target tells nothing about any document but favours rare words.
    """
    table = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, max_run), bucket_counts(target, max_run)))
    rows = docs.select("doc_id", row_key().alias("row_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch):
                buckets, owners, words = feature_buckets(piece.column("text"), max_run)
                features = np.bincount(owners, minlength=len(words))
                weight = np.zeros(len(words), dtype=np.int64)
                np.add.at(weight, owners, table.value.take(buckets))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("row_key"), *map(pa.array, (words, features, weight))],
                    ["doc_id", "row_key", "n_words", "n_features", "weight"],
                )

    numbers = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]
    weighed = rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], rows.schema["row_key"], *numbers]))
    return weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``weigh`` with their rank, from 1, among those drawn; null for all others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, ties to the smaller id. Spark range-partitions the scores;
    a row's rank is its place in its partition after all rows of the partitions before.
    """
    weighed = materialize(weighed)
    long_enough = weighed.where(F.col("n_words") >= least_words)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row_key").asc()]
    placed = materialize(long_enough.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part, place = F.shiftright("at", 33).cast("int"), F.col("at").bitwiseAND((1 << 33) - 1)  # how Spark builds these ids
    counts = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a partition
    before, total = [], 0
    for i in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(i, 0)
    rank = F.get(F.lit(before).cast("array<bigint>"), part) + place + 1
    ranked = placed.withColumn("rank", F.when(rank <= percent * total // 100, rank)).drop("at")
    others = weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, max_run: int = MAX_RUN) -> DataFrame:
    """The drawn documents, with the columns of ``docs``. Rows equal in id and text are drawn together."""
    drawn = draw(weigh(docs, target, max_run), percent).where("rank is not null").select("row_key").distinct()
    return unpacked(split_join(packed(docs), drawn, "row_key", "left_semi"), docs)


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for resembling the benchmark texts, and which tenth is drawn."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return draw(weigh(read_documents(spark, tables_dir), target)).select("doc_id", "n_features", "weight", "score", "rank")
