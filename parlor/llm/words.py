"""Whole-text word arithmetic on Arrow batches, shared by the corpus operators.

A word is a run of characters other than the space and the control characters tab to
carriage return. Texts are handled as UTF-8 bytes, many documents at once: word
boundaries and hashes are array operations, so no Python code runs per word. A word's
hash comes from a running polynomial sum over the bytes, and the hash of any run of
words from a second running sum over the word hashes, so that windows of every length
cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 19  # texts are worked on in pieces of about this size; one document is never cut

GAPS = np.zeros(256, dtype=bool)
GAPS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)  # odd, so that they have an inverse


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64. The longest array for each of the few bases is kept, up to 8 MB."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(1 << 16, 1 << int(count).bit_length()), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 1 << 20:
            _POWERS[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finisher)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """Some consecutive rows of a batch: their bytes end to end, and where each begins."""

    first_row: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some rows: byte positions, and the index of each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # int64, one more than rows

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole rows. A null text counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + chunk_bytes, side="right")) - 1)
        yield Texts(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Small runs of whole rows with a column ``text``, and their texts."""
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            yield batch.slice(texts.first_row, texts.rows), texts


def find_words(texts: Texts, gaps: np.ndarray = GAPS) -> Words:
    """Boundaries of all words; a word ends with its row. ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    np.logical_not(gaps[texts.data], out=inside[:-1])
    edge = np.empty(len(texts.data) + 1, dtype=bool)  # a word begins, or the one before has ended
    edge[0] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    edge[texts.offsets] = True
    starts = np.flatnonzero(edge & inside)
    edge[0] = False
    ended = edge[1:] & inside[:-1]
    return Words(starts, np.flatnonzero(ended) + 1, np.searchsorted(starts, texts.offsets))


def _running(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return sums


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each slice."""
    sums = _running(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE)
    return mix((sums[ends] - sums[starts]) * powers(_inverse(_BYTE_BASE), len(sums))[starts])


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return hash_slices(texts.data, words.starts, words.ends)


def hash_windows(word_hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by first word; runs may cross rows.

    ``which`` picks one of two independent hash functions.
    """
    if len(word_hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    base = _WORD_BASES[which]
    sums = _running(word_hashes, base)
    count = len(word_hashes) - length + 1
    return mix((sums[length:] - sums[:-length]) * powers(_inverse(base), count))


def hash_runs(word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``starts`` up to ``stops``, of any lengths."""
    sums = _running(word_hashes, _WORD_BASES[0])
    spans = (sums[stops] - sums[starts]) * powers(_inverse(_WORD_BASES[0]), len(sums))[starts]
    return mix(spans + (stops - starts).astype(np.uint64))


def window_fits(words: Words, length: int) -> np.ndarray:
    """For each run of ``length`` words that ``hash_windows`` gives: whether it lies in one row."""
    count = max(0, len(words.starts) - length + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    return np.arange(count) + length <= last


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value (the first, if several) in every window of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    best, at, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] < best[:-step]
        best, at = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    return at


@dataclass
class AnchoredRuns:
    """Windows of a fixed number of words, those with a common anchor taken together.

    A window's anchor is the start of the half-length window in it whose hash is least, so
    equal windows have equal anchors wherever they stand. Consecutive windows mostly share
    theirs; a run is a row's windows from word ``start`` up to ``stop`` that share one.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    key: np.ndarray  # hash of the half-length window at the anchor


def anchored_runs(words: Words, word_hashes: np.ndarray, window: int, half: int) -> AnchoredRuns:
    halves = hash_windows(word_hashes, half)
    fits = np.flatnonzero(window_fits(words, window))
    anchor = sliding_argmin(halves, window - half + 1)[fits]
    row = words.row_of_word()[fits]
    new = np.ones(len(fits), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(fits))[: len(begin)] - 1
    return AnchoredRuns(row[begin], fits[begin], fits[last] + 1, anchor[begin], halves[anchor[begin]])
