"""Removal of passages that repeat anywhere in the corpus, by level-wise doubling.

A word goes if it lies in a window of ``window`` consecutive words that also starts anywhere
else, in the same document or another. Comparing all windows would move every position of
the corpus through a shuffle, so shorter windows are tested first, and only those that
repeat are extended to twice their length:

1. Half-length windows. Only the anchors are compared, the half-length windows with the
   least hash in each full window; equal full windows have equal anchors, so nothing is
   lost. An anchor that occurs once rules out all its windows. If an anchor repeats and its
   surroundings are the same everywhere, all its windows repeat and need no more tests.
2. Full-length windows around the anchors that are left, compared by 128-bit hashes.

Every count is combined before its shuffle, and a passage shared by a third of the corpus
is one key whose occurrences adaptive execution can spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import packed, read_documents, unpacked, with_text
from parlor.llm.words import GAP, Texts, chunked, anchored_runs, find_words, hash_runs, hash_windows, hash_words, text_chunks
from parlor.operators.skew import split_join


def _half(window: int) -> int:
    return (window + 1) // 2


def anchor_keys(docs: DataFrame, window: int, half: int, surroundings: bool) -> DataFrame:
    """Anchors (key) of each document; with ``surroundings``, each occurrence and the hash of all its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("row_key").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                words = find_words(chunk)
                hashes = hash_words(chunk, words)
                runs = anchored_runs(words, hashes, window, half)
                if surroundings:
                    around = hash_runs(hashes, runs.start, runs.stop + window - 1)
                    columns = [runs.key.view(np.int64), around.view(np.int64)]
                else:
                    order = np.lexsort((runs.key, runs.row))
                    row, key = runs.row[order], runs.key[order]
                    new = np.ones(len(row), dtype=bool)
                    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                    columns = [key[new].view(np.int64), names[chunk.first_row + row[new]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", other])

    other = "around" if surroundings else "row_key"
    return docs.select("row_key", "text").mapInArrow(run, f"key bigint, {other} bigint")


def _spans(marked: DataFrame, window: int) -> DataFrame:
    """Word spans to judge: with hashes (a, b), a single window; without, known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("settled").is_valid())
            names = batch.column("row_key").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                words = find_words(chunk)
                hashes = hash_words(chunk, words)
                runs = anchored_runs(words, hashes, window, _half(window))
                rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
                settled = listed(batch.column("settled")[rows], runs)
                opened = listed(batch.column("open")[rows], runs)
                counts = (runs.stop - runs.start)[opened]
                single = np.repeat(runs.start[opened] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                first = words.first
                start = np.concatenate([runs.start[settled], single])
                stop = np.concatenate([runs.stop[settled] + window - 1, single + window])
                row = np.concatenate([runs.row[settled], np.repeat(runs.row[opened], counts)])
                known = np.arange(len(start)) < len(start) - len(single)
                pad = np.zeros(len(start) - len(single), dtype=np.int64)
                a, b = (np.concatenate([pad, hash_windows(hashes, window, i)[single].view(np.int64)]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names[chunk.first_row + row]),
                        pa.array((start - first[row]).astype(np.int32)),
                        pa.array((stop - first[row]).astype(np.int32)),
                        pa.array(a, mask=known),
                        pa.array(b, mask=known),
                    ],
                    ["row_key", "start", "stop", "a", "b"],
                )

    return marked.mapInArrow(run, "row_key bigint, start int, stop int, a bigint, b bigint")


def listed(lists: pa.ListArray, runs) -> np.ndarray:
    """Which runs have their key in their own row's list."""
    keys = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    pair = lambda row, key: key ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.flatnonzero(np.isin(pair(runs.row, runs.key), pair(rows, keys)))


def repeated_anchors(keyed: DataFrame, window: int, half: int) -> DataFrame:
    """Per row_key: the keys of its anchors that occur again, in two lists.

    ``settled`` has those around which all windows are the same everywhere, ``open`` the others.
    """
    counted = anchor_keys(keyed, window, half, surroundings=True).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("around").alias("least"), F.max("around").alias("most")
    )
    repeated = counted.where("n > 1").select("key", (F.col("least") == F.col("most")).alias("same"))
    found = split_join(anchor_keys(keyed, window, half, surroundings=False), repeated, "key")
    return found.groupBy("row_key").agg(  # bounded by the document's own words
        F.collect_list(F.when(F.col("same"), F.col("key"))).alias("settled"),
        F.collect_list(F.when(~F.col("same"), F.col("key"))).alias("open"),
    )


def repeated_spans(keyed: DataFrame, window: int) -> DataFrame:
    """Per row_key: spans, an array of (start, stop) word positions that cover what repeats."""
    lists = repeated_anchors(keyed, window, _half(window))
    # A left join, as for the result, so that both read one shuffle of the texts.
    spans = _spans(keyed.join(lists, "row_key", "left"), window)
    windows = spans.where("a is not null")
    again = windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b")
    span = ["row_key", "start", "stop"]
    covered = spans.where("a is null").select(*span).unionByName(split_join(windows, again, ["a", "b"]).select(*span))
    return covered.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _cut(chunk: Texts, spans: pa.ListArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts without the words in their spans, and how many words they had and lost."""
    words = find_words(chunk)
    n_words = np.diff(words.first)
    flat = spans.flatten()
    base = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(depth, base + flat.field("start").to_numpy(zero_copy_only=False), 1)
    np.add.at(depth, base + flat.field("stop").to_numpy(zero_copy_only=False), -1)
    gone = np.cumsum(depth)[:-1] > 0
    lost = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (n_words > 0)
    data, texts = chunk.data.tobytes(), []
    for i in range(chunk.rows):
        begin, end = int(chunk.offsets[i]), int(chunk.offsets[i + 1])
        if not lost[i]:
            texts.append(data[begin:end])
            continue
        a, b = int(words.first[i]), int(words.first[i + 1])
        edge = np.flatnonzero(np.diff(gone[a:b])) + 1
        bounds = [begin, *words.starts[a + edge].tolist(), end]  # a removed word takes the gap after it along
        texts.append(b"".join(data[x:y] for x, y in list(zip(bounds, bounds[1:]))[int(gone[a]) :: 2]))
    return texts, n_words, lost


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """The documents without the passages that repeat, and two more columns.

    ``text`` keeps all other words and the white space after them; ``n_words`` and
    ``n_removed`` count the words before and those removed. Every occurrence of a repeated
    passage goes, the first one too. Windows are judged on the texts as given. A null text
    stays null and has no words; a text whose every word repeats becomes empty. Repeated
    rows repeat each other.
    """
    keyed = packed(docs)
    counts = ["n_words", "n_removed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunked(batches):
            cut, *numbers = _cut(texts, part.column("spans"))
            cut = pa.compute.if_else(part.column("text").is_valid(), pa.array(cut, pa.binary()).cast(pa.string()), None)
            yield pa.RecordBatch.from_arrays([cut, part.column("rest"), *map(pa.array, numbers)], ["text", "rest", *counts])

    marked = keyed.join(repeated_spans(keyed, window), "row_key", "left")
    schema = T.StructType([keyed.schema["text"], keyed.schema["rest"], *(T.StructField(c, T.LongType()) for c in counts)])
    return with_text(unpacked(marked.mapInArrow(run, schema), docs, counts), F.col("text"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once repeated passages of 35 words are gone: counts and a digest."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " "))
    return remove_repeats(docs, window=35).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
