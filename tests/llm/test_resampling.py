"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from parlor.llm import resampling

SCHEMA = "doc_id bigint, text string, weight string, rank int"


def plain(docs, target, longest, percent, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([d[1] for d in docs], target))
    whole, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * wanted)))
    rows = []
    for doc_id, text, *_ in docs:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        n, own = features(text)
        weight = sum(gain(bucket(f)) for f in own)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    drawn = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(drawn[: percent * len(drawn) // 100], start=1):
        r[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "The", "wörd", "ÉTÉ", "x1", "42", "a\x00b", "don't", "--", "　", "λόγος", *(f"w{i}" for i in range(300))]
    rows = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.randrange(60))), "x", 1) for i in range(500)]
    rows += [(600 + i, "the same words again " * 9, "x", 1) for i in range(150)]
    return rows + [(None, "no id " * 20, None, None), (900, None, "x", 1), (901, "", "x", 1), (902, " .,", "x", 1), (903, "z" * 70_000, "x", 1), rows[5]]


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_version(spark, longest):
    rows, wanted = made_up_rows(), ["The w1 w2 w3 wörd", None, "w7 " * 50]
    docs = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = resampling.draw(resampling.weigh(docs, target, longest), percent=30)
    got = Counter((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect())
    expected = plain(rows, wanted, longest, 30, 20)
    assert got == expected
    chosen = resampling.resample(docs, target, percent=30, max_run=longest)
    assert chosen.columns == docs.columns
    assert {r.doc_id for r in chosen.collect()} == {r[0] for r in expected if r[4]}


def test_whole_tables(spark, tables):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]
    found = Counter(tuple(r) for r in resampling.document_importance(spark, tables).collect())
    assert found == plain(read("documents", "doc_id", "text"), [t for t, in read("benchmark", "text")], 1, 10, 20)


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.draw(resampling.weigh(nothing, nothing)).count() == 0
    assert resampling.resample(nothing, nothing).count() == 0
