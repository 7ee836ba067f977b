"""Repeated passages through a sparse suffix array.

Of all suffixes of all texts, those are retained that begin at an anchor: in every window of
``MIN_WORDS`` words, the run of ``PREFIX_WORDS`` words with the least hash. A passage of
``MIN_WORDS`` words thus has a retained suffix near its start wherever it stands. Suffixes whose
first ``PREFIX_WORDS`` words occur only once are dropped before sorting; the rest are sorted over
the whole cluster by their words, and neighbours are compared to the right and left of the
prefix. A suffix has at most ``SIDE + 1`` windows of ``MIN_WORDS`` words around its prefix, and a
passage of any length is the union of its windows.

Suffixes that share a window also share its right part, so they stand in one stretch of the
sorted order, but words to the left can tie two that are far apart in it. Windows whose
stretch reaches beyond the neighbours are therefore counted by hash over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor.llm.documents import packed, read_documents
from parlor.llm.repeats import listed, repeated_anchors
from parlor.llm.words import anchored_runs, chunked, find_words, hash_words, mix
from parlor.operators.skew import split_join
from parlor.session import materialize, run_folder

MIN_WORDS = 50
PREFIX_WORDS = 35
SIDE = MIN_WORDS - PREFIX_WORDS  # words kept on either side of the prefix
NEIGHBOURS = 8  # suffixes compared with each in either direction of the sorted order

_SUFFIX = "row_key bigint, start int, stop int, key bigint, after binary, before binary"
_COMPARED = f"{_SUFFIX}, sides bigint"

_BEFORE = np.arange(SIDE + 1)  # a suffix's windows, by how many of their words come before the prefix
_PLACES = mix(np.arange(1, 2 * SIDE + 1, dtype=np.uint64)).reshape(2, SIDE) | np.uint64(1)  # a factor for each word beside it


def _sides(codes: np.ndarray, begin: np.ndarray, count: np.ndarray, step: int) -> pa.Array:
    """For each item, ``count`` word codes from ``begin`` on, in steps of 1 or -1, as bytes."""
    stops = np.cumsum(count)
    within = np.arange(count.sum()) - np.repeat(stops - count, count)
    data = codes[np.repeat(begin, count) + step * within].tobytes()
    offsets = np.concatenate([[0], stops * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes to sort; where all surroundings are equal, the whole match, without key."""
    for part, texts in chunked(batches):
        names = part.column("row_key").to_numpy()
        words = find_words(texts)
        hashes = hash_words(texts, words)
        codes = (hashes >> np.uint64(32)).astype(np.uint32)
        runs = anchored_runs(words, hashes, MIN_WORDS, PREFIX_WORDS)
        known, to_sort = (listed(part.column(c), runs) for c in ("settled", "open"))
        at, row = runs.anchor[to_sort], runs.row[to_sort]
        end = at + PREFIX_WORDS
        none = pa.nulls(len(known), pa.binary())
        for owner, start, stop, key, after, before in (
            (runs.row[known], runs.start[known], runs.stop[known] + MIN_WORDS - 1, pa.nulls(len(known), pa.int64()), none, none),
            (
                row, at, end, pa.array(runs.key[to_sort].view(np.int64)),
                _sides(codes, end, np.minimum(SIDE, words.first[row + 1] - end), 1),
                _sides(codes, at - 1, np.minimum(SIDE, at - words.first[row]), -1),
            ),
        ):
            first = words.first[owner]
            spans = [pa.array((x - first).astype(np.int32)) for x in (start, stop)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[owner]), *spans, key, after, before], ["row_key", "start", "stop", "key", "after", "before"]
            )


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word codes in rows of SIDE + 1, and how many there are; missing ones differ from those of the nearest rows."""
    out = np.repeat((np.arange(len(column)) % (NEIGHBOURS + 1)).astype(np.uint32)[:, None], SIDE + 1, axis=1)
    sizes = np.diff(np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]) // 4
    out[np.arange(SIDE + 1) < sizes[:, None]] = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32)
    return out, sizes


def _hash_sides(after: np.ndarray, before: np.ndarray, row: np.ndarray, n_before: np.ndarray) -> np.ndarray:
    """Hash of the words beside the prefix in the window of each ``row`` that has ``n_before`` of them before it."""
    sums = []
    for codes, places in zip((after, before), _PLACES):
        sums.append(np.zeros((len(codes), SIDE + 1), dtype=np.uint64))
        np.cumsum(mix(codes[:, :SIDE].astype(np.uint64) + np.uint64(1)) * places, axis=1, out=sums[-1][:, 1:])
    return mix(sums[0][row, SIDE - n_before] + sums[1][row, n_before])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the windows that each sorted suffix shares with a neighbour of the same prefix.

    Gives three kinds of rows: spans that repeat, without key; single windows that suffixes
    beyond the neighbours may share, with key and ``sides``, a hash of their other words; and
    as they are the suffixes at either end of the task's rows, whose other neighbours are in
    other tasks.
    """

    def made(row_key, start, stop, key=None, sides=None) -> pa.RecordBatch:
        numbers = [pa.nulls(len(start), pa.int64()) if x is None else pa.array(x.view(np.int64)) for x in (key, sides)]
        blank = pa.nulls(len(start), pa.binary())
        spans = [pa.array(x.astype(np.int32)) for x in (start, stop)]
        return pa.RecordBatch.from_arrays([row_key, *spans, numbers[0], blank, blank, numbers[1]], names)

    def as_is(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(rows.num_rows, pa.int64())], names)

    names = ["row_key", "start", "stop", "key", "after", "before", "sides"]
    kept, seen = None, 0  # the last suffixes before the batch, and how many there were
    for batch in batches:
        whole = batch.filter(batch.column("key").is_null())
        yield made(whole.column("row_key"), whole.column("start").to_numpy(), whole.column("stop").to_numpy())

        rows = pa.concat_batches([kept, batch]) if kept else batch
        key, start = rows.column("key").fill_null(0).to_numpy(), rows.column("start").to_numpy()
        (after, _), (before, n_before) = (_codes(rows.column(side).fill_null(b"")) for side in ("after", "before"))
        found, beyond = (np.zeros((len(key), SIDE + 1), dtype=bool) for _ in range(2))
        for hop in range(1, min(NEIGHBOURS, len(key) - 1) + 1):
            right, left = ((codes[hop:] != codes[:-hop]).argmax(axis=1)[:, None] for codes in (after, before))
            in_order = (key[hop:] == key[:-hop])[:, None] & (SIDE - _BEFORE <= right)
            equal = in_order & (_BEFORE <= left)
            for marks, new in ((found, equal), (beyond, in_order))[: 1 + (hop == NEIGHBOURS)]:
                marks[hop:] |= new
                marks[:-hop] |= new

        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, least), (_, most) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        yield made(rows.column("row_key").take(pa.array(row)), start[row] - most + 1, start[row] - least + MIN_WORDS)

        row, n = np.nonzero(beyond & (_BEFORE <= n_before[:, None]))
        sides = _hash_sides(after, before, row, n)
        # Of equal windows known to repeat, one is enough for others to find.
        known = np.flatnonzero(found[row, n])
        needed = ~found[row, n]
        needed[known[np.unique(sides[known] ^ key[row[known]].view(np.uint64), return_index=True)[1]]] = True
        row, n, sides = row[needed], n[needed], sides[needed]
        yield made(rows.column("row_key").take(pa.array(row)), start[row] - n, start[row] - n + MIN_WORDS, key[row], sides)

        if kept is None:
            yield as_is(rows.slice(0, NEIGHBOURS))
        kept, seen = rows.slice(max(0, len(key) - NEIGHBOURS)), seen + batch.num_rows
    if seen > NEIGHBOURS:  # else all have been given
        yield as_is(kept.slice(max(0, 2 * NEIGHBOURS - seen)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each passage of ``MIN_WORDS`` words or more that stands anywhere else too.

    Returns doc_id, start and stop (word positions in its document) and n_words. Documents
    without such a passage, null and empty texts among them, give no rows. Repeated rows
    repeat each other. Passages that overlap or touch are one.
    """
    keyed = packed(docs)
    lists = repeated_anchors(keyed, MIN_WORDS, PREFIX_WORDS)
    found = keyed.select("row_key", "text").join(lists, "row_key").mapInArrow(_suffixes, _SUFFIX)
    order = ["key", "after", "before", "row_key", "start"]
    # Matches known whole have no key; they pass through, so that the texts are read once.
    array = found.repartitionByRange(*order).sortWithinPartitions(*order)
    folder = run_folder(docs.sparkSession, "suffixes")
    array.mapInArrow(_compare, _COMPARED).write.parquet(folder)
    compared = docs.sparkSession.read.parquet(folder)
    # Some suffixes from each task; sorted together, those of adjoining tasks are neighbours.
    ends = compared.where("key is not null and sides is null").drop("sides").repartition(1).sortWithinPartitions(*order)
    results = compared.unionByName(materialize(ends.mapInArrow(_compare, _COMPARED)))

    span = ["row_key", "start", "stop"]
    windows = results.where("sides is not null").select(*span, "key", "sides")
    place = F.struct("row_key", "start")  # one window can be given twice
    again = windows.groupBy("key", "sides").agg(F.min(place).alias("least"), F.max(place).alias("most")).where("least != most")
    far = split_join(windows, again.select("key", "sides"), ["key", "sides"])
    spans = results.where("key is null").select(*span).unionByName(far.select(*span))

    line = Window.partitionBy("row_key").orderBy("start", "stop")  # a document's own spans
    reach = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.distinct().withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
    numbered = marked.withColumn("passage", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("row_key", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    passages = merged.withColumn("n_words", F.col("stop") - F.col("start"))
    return keyed.select("row_key", "rest.doc_id").join(passages, "row_key").select("doc_id", "start", "stop", "n_words")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that repeats in the documents."""
    return repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
