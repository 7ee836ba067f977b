"""Quality rules: plain counts of every text, and its likeness to trusted documents.

The likeness is the log-likelihood ratio of a text's hashed three-byte grams under two
multinomials, one over documents that people marked as good, one over the whole raw corpus,
divided by the number of grams. The trusted counts are smoothed towards the raw ones: without
trusted documents the two are equal, and a few of them say little about any text. Ordinary prose scores about zero whatever its length; text
made of what trusted documents hardly hold scores far below. Every text is judged by the
same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import packed, read_documents, unpacked
from parlor.llm.features import count_buckets, gram_buckets, gram_counts, gram_sums, inner_grams, labelled_texts
from parlor.llm.words import GAPS, Texts, find_words, hash_slices, hash_windows, hash_words, mix, chunked, window_fits

GRAM = 3
BUCKET_BITS = 16
THRESHOLD = -0.5  # mean log ratio a gram
PRIOR = 1 << 17  # grams, spread like those of the raw corpus, that are added to the trusted ones

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    inside = inner_grams(texts, GRAM)
    owner = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))[: len(inside)]
    return gram_buckets(texts.data, GRAM, BUCKET_BITS)[inside], owner[inside]


def likeness_table(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each gram bucket between ``trusted`` texts (label, text) and all documents."""
    count = lambda rows: sum(count_buckets(rows, _grams, 1 << BUCKET_BITS).values(), np.zeros(1 << BUCKET_BITS))
    raw, good = count(docs.select(F.lit("all").alias("label"), "text")), count(trusted)
    ratio, seen = np.zeros(1 << BUCKET_BITS), raw > 0  # no document asks for the others
    raw = raw[seen] / raw.sum()
    good = good[seen] + PRIOR * raw
    ratio[seen] = np.log(good / good.sum()) - np.log(raw)
    return ratio


def _again(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur again in their own row, and which of those are not the first there."""
    _, first, number, counts = np.unique(
        hashes ^ mix(rows.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True
    )
    later = np.ones(len(hashes), dtype=bool)
    later[first] = False
    return counts[number] > 1, later


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The columns COUNTS of some texts."""
    rows, words = texts.rows, find_words(texts)
    per_row = lambda at: np.bincount(at, minlength=rows)[:rows]
    within = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[texts.offsets])
    characters = within(((texts.data & 0xC0) != 0x80) & ~GAPS[texts.data])

    breaks = texts.data == ord("\n")
    begins = np.zeros(len(texts.data) + 1, dtype=bool)
    begins[1:] = breaks
    begins[texts.offsets] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    ends = ends - breaks[ends - 1]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    _, later = _again(owner, hash_slices(texts.data, starts, ends))

    fits = np.flatnonzero(window_fits(words, 3))
    word_row = words.row_of_word()
    again, _ = _again(word_row[fits], hash_windows(hash_words(texts, words), 3)[fits])
    repeated = np.zeros(len(words.starts), dtype=bool)
    for i in range(3):
        repeated[fits[again] + i] = True
    return [np.diff(words.first), characters, within(_SYMBOLS[texts.data]), per_row(owner[later]), per_row(word_row[repeated])]


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with COUNTS, likeness, base_failed and kept; ``trusted`` has texts (label, text).

    Words are runs of characters other than spaces and tab to carriage return. n_dup_lines
    counts lines with a word that equal an earlier line, n_repeat_words the words in
    three-word windows found twice or more in the text. A text fails the base rules with
    fewer than 50 words or over half of them repeated; a null or empty one has no words and
    fails. Others are kept if their likeness reaches ``threshold``. With nothing trusted every
    likeness is 0 and the base rules alone decide. Repeated rows are each judged.
    """
    rows = packed(docs)
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(likeness_table(docs, trusted))  # 2 ** BUCKET_BITS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in chunked(batches):
            sums = gram_sums(chunk, GRAM, table.value[gram_buckets(chunk.data, GRAM, BUCKET_BITS)])
            found = [*text_counts(chunk), sums / np.maximum(gram_counts(chunk, GRAM), 1)]
            yield pa.RecordBatch.from_arrays(
                [part.column("text"), part.column("rest"), *map(pa.array, found)], ["text", "rest", *COUNTS, "likeness"]
            )

    numbers = [*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("likeness", T.DoubleType())]
    schema = T.StructType([rows.schema["text"], rows.schema["rest"], *numbers])
    measured = rows.mapInArrow(run, schema)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= threshold))
    return unpacked(judged, docs, [*COUNTS, "base_failed", "kept", "likeness"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; documents labelled as good quality are the trusted ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where("quality = 1")
    return judge(docs, labelled_texts(docs, labels, "quality")).drop("text")
