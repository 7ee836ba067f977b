"""Byte-level BPE: texts to token ids and back, by a public rank file.

Texts are first cut into pieces, where the tokenizer's split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

would. No regular expression runs: every character becomes a symbol (a letter, a number,
white space before more white space, ...), every symbol a function from the state of the
piece in progress to the next state, and composing functions is associative, so the states at
all characters of many texts come from a parallel prefix scan over small integers. Each
piece is then merged by rank once and remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.llm.documents import packed, read_documents, unpacked
from parlor.llm.words import Texts, chunked

RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_PIECES = 1 << 17  # per Python worker
WIDEST = 48  # bytes up to which pieces are merged many at a time
NEVER = 1 << 40  # rank of a pair that is no token

# Symbols. A quote is special if a contraction follows: it then takes one or two letters along.
LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, INNER_SPACE, LAST_BLANK, LAST_SPACE = range(8)
# What the piece in progress may still take: letters, numbers, others, white space, any one of
# the first three (after a leading blank), one or two letters of a contraction, or nothing.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, AFTER_BLANK, TAKE_1, TAKE_2, CLOSED = range(8)

# Where a symbol continues the piece instead of beginning one: (state, symbol) -> next state.
_CONTINUES = {
    (IN_LETTERS, LETTER): IN_LETTERS,
    (AFTER_BLANK, LETTER): IN_LETTERS,
    (TAKE_2, LETTER): TAKE_1,
    (TAKE_1, LETTER): CLOSED,
    (IN_NUMBERS, NUMBER): IN_NUMBERS,
    (AFTER_BLANK, NUMBER): IN_NUMBERS,
    **{(state, symbol): IN_OTHERS for state in (IN_OTHERS, AFTER_BLANK) for symbol in (OTHER, QUOTE_1, QUOTE_2)},
    (IN_SPACE, INNER_SPACE): IN_SPACE,
}
_BEGINS = [IN_LETTERS, IN_NUMBERS, IN_OTHERS, TAKE_1, TAKE_2, IN_SPACE, AFTER_BLANK, CLOSED]  # by symbol


@lru_cache(maxsize=1)
def _scan_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Composition table of the transition functions, the constant value of each (or 255), and
    where a symbol begins a piece, by state and symbol.

    Functions 0 to 7 belong to the symbols, 8 to 15 to the same symbols at a text's start.
    """
    functions = [tuple(_CONTINUES.get((s, c), _BEGINS[c]) for s in range(8)) for c in range(8)]
    functions += [(_BEGINS[c],) * 8 for c in range(8)]
    number = {f: i for i, f in enumerate(functions)}
    done = 0
    while done < len(functions):  # close under composition
        done = len(functions)
        for f in functions[:done]:
            for g in functions[:done]:
                h = tuple(f[s] for s in g)
                if h not in number:
                    number[h] = len(functions)
                    functions.append(h)
    after = np.array([[number[tuple(f[s] for s in g)] for g in functions] for f in functions], dtype=np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else 255 for f in functions], dtype=np.uint8)
    begins = np.array([[(s, c) not in _CONTINUES for c in range(8)] for s in range(8)])
    return after, constant, begins


@lru_cache(maxsize=1)
def _letters_numbers_spaces() -> np.ndarray:
    """For every code point LETTER, NUMBER, INNER_SPACE or OTHER, by the Unicode tables of tiktoken itself.

    Its encoder skips what its pattern doesn't match, which tells the members of a class.
    """
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    single = {bytes([i]): i for i in range(256)}
    for symbol, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (INNER_SPACE, r"\s")):
        probe = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        members = bytes(probe.encode_ordinary(every)).decode("utf-8")
        table[np.frombuffer(members.encode("utf-32-le"), dtype=np.uint32)] = symbol
    return table


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Symbols of the characters of several texts, which begin at the positions ``first``."""
    symbols = _letters_numbers_spaces()[points]
    n = len(points)
    ahead = np.zeros((2, n), dtype=np.uint32)  # the next two characters of the same text, or zero
    ahead[0, :-1] = points[1:]
    ahead[1, :-2] = points[2:]
    ahead[0, first[first > 0] - 1] = 0
    ahead[1, first[first > 0] - 1] = 0
    ahead[1, first[first > 1] - 2] = 0

    quotes = np.flatnonzero(points == ord("'"))
    one, two = ahead[0, quotes], ahead[1, quotes]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce(pairs)]] = QUOTE_2

    spaces = np.flatnonzero(symbols == INNER_SPACE)
    more = _letters_numbers_spaces()[ahead[0, spaces]] == INNER_SPACE
    at_end = np.zeros(n + 1, dtype=bool)
    at_end[first] = at_end[n] = True
    last = spaces[~more & ~at_end[spaces + 1]]
    symbols[last] = np.where(points[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    return symbols


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Character positions at which pieces begin, for texts end to end that begin at ``first``."""
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    after, constant, begins = _scan_tables()
    symbols = _symbols(points, first)
    scanned = symbols.copy()
    scanned[first] += 8
    reach = 1  # scanned[i] composes the functions of the characters i - reach + 1 to i
    while (constant[scanned] == 255).any():
        scanned[reach:] = after[scanned[reach:], scanned[:-reach]]
        reach *= 2
    begun = np.ones(len(points), dtype=bool)
    begun[1:] = begins[constant[scanned[:-1]], symbols[1:]]
    begun[first] = True
    return np.flatnonzero(begun)


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge one piece's pairs by rank, then position, with a heap over linked parts."""
    end = list(range(1, len(piece) + 1))  # of the part that begins here
    before = list(range(-1, len(piece) - 1))
    alive = [True] * len(piece)
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < len(piece) and (rank := ranks.get(piece[start : end[middle]])) is not None:
            heapq.heappush(heap, (rank, start, end[middle]))

    for start in range(len(piece)):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not alive[start] or middle >= len(piece) or end[middle] != stop:
            continue
        alive[middle] = False
        end[start] = stop
        if stop < len(piece):
            before[stop] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    return [ranks[piece[i : end[i]]] for i in range(len(piece)) if alive[i]]


class Vocabulary:
    """Ranks of the tokens, and the ids of pieces met lately."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, dtype=np.int32)
        self.lengths[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([*map(pairs.get, self.pair_keys.tolist()), NEVER], dtype=np.int64)
        self.known: dict[bytes, list[int]] = {}

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two adjacent ones merge into, or NEVER; an id of -1 is no token."""
        key = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (right >= 0), self.pair_ranks[at], NEVER)

    def _merge(self, pieces: list[bytes], width: int) -> None:
        """Merge many pieces of at most ``width`` bytes: in each round, the best pair of every piece."""
        padded = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.where(np.arange(width) < sizes[:, None], self.byte_ids[padded.reshape(-1, width)], -1)
        ids = np.concatenate([ids, np.full((len(ids), 1), -1)], axis=1)
        pairs = np.concatenate([self.pair_rank(ids[:, :-1], ids[:, 1:]), np.full((len(ids), 1), NEVER)], axis=1)
        column, owner = np.arange(width), np.arange(len(ids))
        done = np.full((len(ids), width), -1)
        while len(owner):
            best = pairs.argmin(axis=1)
            row = np.arange(len(owner))
            merged = pairs[row, best]
            more = merged < NEVER
            done[owner[~more]] = ids[~more, :width]
            ids, pairs, owner, best, merged = ids[more], pairs[more], owner[more], best[more], merged[more]
            row = np.arange(len(owner))
            after = column + (column > best[:, None])  # drop the column right of the pair's first
            ids[:, :width] = np.take_along_axis(ids, after, axis=1)
            pairs[:, :width] = np.take_along_axis(pairs, after, axis=1)
            ids[row, best] = merged
            pairs[row, best] = self.pair_rank(merged, ids[row, best + 1])
            inner = np.flatnonzero(best)
            left = best[inner] - 1
            pairs[inner, left] = self.pair_rank(ids[inner, left], merged[inner])
        counts = (done >= 0).sum(axis=1).tolist()
        self.known.update((piece, ids[:n]) for piece, ids, n in zip(pieces, done.tolist(), counts))

    def look_up(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece: adjacent parts merge, the pair of lowest rank first, leftmost first."""
        if len(self.known) >= REMEMBERED_PIECES:
            self.known.clear()
        by_width: dict[int, list[bytes]] = {}
        for piece in set(pieces).difference(self.known):
            if (whole := self.ranks.get(piece)) is not None:
                self.known[piece] = [whole]
            elif len(piece) > WIDEST:
                self.known[piece] = _merge_long(piece, self.ranks)
            else:
                by_width.setdefault(-len(piece) // 4 * -4, []).append(piece)
        for width, group in by_width.items():
            self._merge(group, width)
        return [*map(self.known.__getitem__, pieces)]


@lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> Vocabulary:
    return Vocabulary(rank_lines)


def encode_chunk(chunk: Texts, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of several texts end to end, and how many each has."""
    data = chunk.data.tobytes()
    points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    at_byte = np.flatnonzero((chunk.data & 0xC0) != 0x80)  # where each character begins
    filled = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    starts = at_byte[piece_starts(points, np.searchsorted(at_byte, filled))]
    bounds = [*starts.tolist(), len(data)]
    merged = words.look_up([data[a:b] for a, b in zip(bounds, bounds[1:])])
    sizes = np.zeros(len(merged) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, merged), dtype=np.int64, count=len(merged)), out=sizes[1:])
    ids = np.fromiter(chain.from_iterable(merged), dtype=np.int32, count=int(sizes[-1]))
    return ids, np.diff(sizes[np.searchsorted(starts, chunk.offsets)])


def _rank_lines(docs: DataFrame, rank_file: str | None):
    """The rank file, read once and sent to the executors; its size is that of the vocabulary."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def decode_ids(ids: np.ndarray, words: Vocabulary) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(words.tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, rank_file: str | None = None, decoded: bool = False) -> DataFrame:
    """The documents with their token ids, and each token's offset in the text's UTF-8 bytes.

    Adds ``ids`` and ``offsets``, arrays of int. Special tokens are ordinary text. A null text
    counts as empty and has no tokens. ``rank_file`` defaults to the 50k byte-level vocabulary
    in the folder that the environment variable TOKENIZER_DIR names. With ``decoded``, a column
    of that name has the bytes decoded from the ids, in the same pass over the texts.
    """
    lines = _rank_lines(docs, rank_file)
    rows = packed(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines.value)
        for part, chunk in chunked(batches):
            ids, counts = encode_chunk(chunk, words)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            lengths = words.lengths[ids]
            offsets = (np.cumsum(lengths, dtype=np.int64) - lengths - np.repeat(chunk.offsets[:-1], counts)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (ids, offsets)]
            if decoded:
                lists.append(pa.array([decode_ids(ids[a:b], words) for a, b in zip(bounds, bounds[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays([part.column("text"), part.column("rest"), *lists], ["text", "rest", *added])

    ints = T.ArrayType(T.IntegerType())
    added = {"ids": ints, "offsets": ints} | ({"decoded": T.BinaryType()} if decoded else {})
    schema = T.StructType([rows.schema["text"], rows.schema["rest"], *(T.StructField(*f) for f in added.items())])
    return unpacked(rows.mapInArrow(run, schema), docs, [*added])


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The rows with ``decoded``, the bytes that their ``ids`` stand for; null ids give no bytes."""
    lines = _rank_lines(encoded, rank_file)
    rows = encoded.select("ids", F.struct(*[c for c in encoded.columns if c != "decoded"]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines.value)
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            texts = [decode_ids(ids.values.to_numpy(), words) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary())], ["row", "decoded"])

    schema = T.StructType([rows.schema["row"], T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(run, schema).select("row.*", "decoded")


def digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: doc_id, token count, digests of the ids and of the bytes decoded from them, and the ids."""
    return encode(docs.select("doc_id", "text"), rank_file, decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document, by the 50k byte-level vocabulary."""
    return digests(read_documents(spark, tables_dir)).drop("ids")
