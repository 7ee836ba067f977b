"""Token ids against the tiktoken library, over made-up texts and every kind of character."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parlor.llm import tokens
from parlor.llm.words import Texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id bigint, text string, lang string, ids string"


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)


@pytest.fixture(scope="module")
def library():
    with open(rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(texts: list[str]) -> list[list[int]]:
    with open(rank_file(), "rb") as file:
        words = tokens.vocabulary(file.read())
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    ids, counts = tokens.encode_chunk(Texts(0, np.frombuffer(b"".join(data), dtype=np.uint8), offsets), words)
    stops = np.cumsum(counts)
    return [ids[b - n : b].tolist() for n, b in zip(counts, stops)]


ODD = ["it's", "'s's", "''s", "'re've'll 'd", " 's", "\n's", "a  b", "a \n b\n", "  ", " \n", "x' s", "'", "'r", "'l", "don't 'tis I'M",
       " é", "　 日本", "½ ²x", "<|endoftext|>", "👩‍👩‍👧 é", "\x1c\x85a", "9'll9", " '", "' ", "s", ""]


def test_odd_texts(library):
    assert encode(ODD) == [library.encode_ordinary(t) for t in ODD]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("''''stmdrevlla A  \n\t9.é 日½-")), max_size=30) | st.text(max_size=20), max_size=5))
def test_any_text(library, texts):
    assert encode(texts) == [library.encode_ordinary(t) for t in texts]


def test_long_pieces(library):
    rng = random.Random(1)
    texts = ["a" * 30_000, "".join(rng.choices("abcdeé", k=20_000)), " " * 5000 + "x", "=" * 999]
    assert encode(texts) == [library.encode_ordinary(t) for t in texts]


def test_tables_round_trip(spark, library):
    texts = [None, *ODD, "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)
    rows = tokens.decode(tokens.encode(docs)).collect()
    assert [f for f in rows[0].asDict()] == ["doc_id", "text", "lang", "ids", "offsets", "decoded"]
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        parts = [library.decode_single_token_bytes(i) for i in row.ids]
        assert row.offsets == [sum(map(len, parts[:i])) for i in range(len(parts))][:300] + row.offsets[300:]
    for row in tokens.digests(docs).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert tokens.digests(spark.createDataFrame([], SCHEMA)).count() == 0
