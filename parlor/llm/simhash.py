"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word shingles.
Fingerprints that differ in at most ``max_bits`` bits are linked, and linked documents form
groups, transitively. Links are found through covering bit masks (Pagh, 2016): every bit
position gets a non-zero vector of ``max_bits + 1`` bits, and each non-zero vector v of that
length is one table, whose mask holds the positions with an odd inner product with v. Any
``max_bits`` positions leave some v orthogonal to all of them, so two fingerprints within
the distance agree on that table's mask: no link can be missed.

Only different fingerprints are compared, so copies cost nothing. Buckets of many
fingerprints are not compared pair by pair: two fingerprints within two bits always have a
common neighbour within one bit, so their members meet, linearly, at those neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.llm.documents import packed, read_documents, row_key, unpacked
from parlor.llm.words import Texts, chunked, find_words
from parlor.operators.components import component_of
from parlor.operators.skew import split_join
from parlor.session import materialize

HASH_SEED = 42
BITS = 64
PAIRWISE_BUCKET = 64  # buckets up to this size are compared pair by pair, larger ones through neighbours

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def covering_masks(max_bits: int) -> list[int]:
    """One mask per table, as signed 64-bit integers."""
    size = 1 << (max_bits + 1)
    vectors = [1 + position % (size - 1) for position in range(BITS)]
    masks = []
    for table in range(1, size):
        mask = sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document the bits set in over half its hashes; documents own consecutive hashes."""
    out = np.zeros(len(first) - 1, dtype=np.uint64)
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    as_bytes = hashes.view(np.uint8).reshape(-1, 8)
    for bit in range(BITS):  # little-endian: bit b lies in byte b // 8
        is_set = (as_bytes[:, bit // 8] >> np.uint8(bit % 8)) & np.uint8(1)
        ones = np.add.reduceat(is_set, first[:-1][filled], dtype=np.int64)
        out[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints_of(chunk: Texts, shingle_words: int) -> np.ndarray:
    """Fingerprints of whole texts; a text without words has fingerprint zero."""
    digest = xxhash.xxh64_intdigest
    words = find_words(chunk)
    # All words end to end, single spaces between them, so that a shingle is one slice.
    data, lengths = chunk.data.tobytes().translate(_LOWER), words.ends - words.starts
    joined = b" ".join([data[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist())])
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n_words = np.diff(words.first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(n_shingles)])
    head = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n_shingles)
    tail = np.minimum(head + shingle_words, np.repeat(words.first[1:], n_shingles)) - 1
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist())),
        dtype=np.uint64,
        count=len(head),
    )
    return _majority(hashes, first)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, row_key and bits, its fingerprint as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunked(batches):
            bits = pa.array(fingerprints_of(texts, shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), bits], ["doc_id", "row_key", "bits"])

    rows = docs.select(F.col("doc_id").cast("bigint"), row_key().alias("row_key"), "text")
    return rows.mapInArrow(run, "doc_id bigint, row_key bigint, bits bigint")


def _meeting_points(max_bits: int) -> Column:
    """Values at which two different fingerprints within ``max_bits`` (1 or 2) always meet.

    At distance one they agree once the differing bit is cleared; at distance two, or one,
    some value is at most one bit away from both.
    """
    flips = [F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)]
    bits = F.col("bits")
    if max_bits == 1:
        points = [(i, bits.bitwiseAND(F.bitwise_not(flip))) for i, flip in enumerate(flips)]
    else:
        points = [(0, bits), *((0, bits.bitwiseXOR(flip)) for flip in flips)]
    return F.array(*[F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in points])


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within ``max_bits``.

    ``prints`` has one row per fingerprint, in column ``bits``. Distances of one and two bits are supported.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    tables = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(mask)).alias("masked"))
        for i, mask in enumerate(covering_masks(max_bits))
    ])
    bucketed = prints.select("bits", F.explode(tables).alias("t")).select("bits", "t.table", "t.masked")
    bucket = ["table", "masked"]
    sizes = bucketed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(split_join(bucketed, sizes, bucket))

    small = shared.where(F.col("members") <= PAIRWISE_BUCKET)
    # At most PAIRWISE_BUCKET values are collected.
    groups = small.groupBy(*bucket).agg(F.array_sort(F.collect_list("bits")).alias("all"))
    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_bits
    pairs = groups.select("all", F.explode("all").alias("a")).select(
        "a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & near(b, F.col("a")))).alias("b")
    )

    crowded = shared.where(F.col("members") > PAIRWISE_BUCKET).select("bits").distinct()
    meeting = crowded.select("bits", F.explode(_meeting_points(max_bits)).alias("m")).select("bits", "m.kind", "m.at")
    # A value has 64 neighbours at one bit, so at most 65 fingerprints meet there, all within two bits.
    met = meeting.groupBy("kind", "at").agg(F.collect_set("bits").alias("all")).where(F.size("all") > 1)
    stars = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, row_key, bits (the fingerprint as a signed
    integer), component_id (the least doc_id in its group) and keep (true for one
    document of each group, the one with the least doc_id). A null or empty text has
    fingerprint zero and is linked like any other; a null doc_id is never the least
    unless the whole group has none, and then component_id is null.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("least")
    prints = materialize(rows.groupBy("bits").agg(least))
    component = component_of(links(prints, max_bits)).withColumnRenamed("vertex", "bits")
    grouped = split_join(prints, component, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    heads = grouped.groupBy("component").agg(F.min("least").alias("head"))
    named = split_join(grouped.select("bits", "component"), heads, "component").select("bits", "head")
    return split_join(rows, named, "bits").select(
        "doc_id",
        "row_key",
        "bits",
        F.col("head.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("head.row_key")).alias("keep"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: the least doc_id of each group stays.

    Rows that repeat both id and text count as one document.
    """
    kept = near_duplicates(docs, shingle_words, max_bits).where("keep").select("row_key").distinct()
    return unpacked(packed(docs).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]), docs)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    found = near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
