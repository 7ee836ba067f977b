"""Source mixing against a plain water-filling and seat-by-seat apportionment."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from parlor.llm import mixture

SCHEMA = "doc_id bigint, text string, source string, size string, taken int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_targets(sizes: dict, weights=(5, 2, 1), repeats=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_ = {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > repeats * sizes[s]}
        target |= {s: repeats * sizes[s] for s in above} if above else share
        open_ = open_ - above if above else set()
    return target


def made_up_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    names = [None, "", "a", "Z", "é", "big", "tiny"]
    rows = [(i, " \n".join(f"w{rng.randrange(99)}" for _ in range(int(rng.paretovariate(1) * 8))), rng.choices(names, (2, 1, 3, 4, 5, 30, 0))[0], "x", 1)
            for i in range(n)]
    return rows + [(n, "one small text", "tiny", "x", 1), (n + 1, None, "a", "x", 1), (n + 2, " ", "empty source", "x", 1), (None, "no id", None, "x", 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_shares_follow_targets(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixture.shares(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r for r in rows}
    sizes, taken = Counter(), Counter()
    for r in found:
        n = len(words_of(texts[r.doc_id][1]))
        assert r.size == n and 0 <= r.taken <= 3 * n
        sizes[texts[r.doc_id][2]] += n
        taken[texts[r.doc_id][2]] += r.taken
    target = plain_targets(sizes)
    for r in found:
        source = texts[r.doc_id][2]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.03, abs=8)
    again = mixture.shares(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_seats_go_to_highest_quotients(spark):
    rng = random.Random(4)
    groups = {g: [rng.choice([0, rng.randrange(1, 9), rng.randrange(1, 5000)]) for _ in range(rng.randrange(1, 30))] for g in range(25)}
    seats = {g: rng.randrange(0, 200) for g in groups}
    rows = [(g, i, size, seats[g]) for g, sizes in groups.items() for i, size in enumerate(sizes)]
    table = spark.createDataFrame(rows, "g int, i int, size long, seats long")
    found = defaultdict(dict)
    for r in mixture.apportion(table, ["g"], ["i"], "size", "seats").collect():
        found[r.g][r.i] = r.quota
    for g, sizes in groups.items():
        won = [0] * len(sizes)
        for _ in range(seats[g] if sum(sizes) else 0):
            best = max(range(len(sizes)), key=lambda i: (sizes[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        assert [found[g][i] for i in range(len(sizes))] == won


def test_mixed_corpus_has_whole_documents(spark):
    rows = made_up_rows(3)
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA)
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns
    got, want = Counter(), Counter()
    for r in mixed.collect():
        got[r.doc_id] += len(words_of(r.text))
        assert next(t for i, t, *_ in rows if i == r.doc_id) == r.text
    taken, target, longest = Counter(), {}, Counter()
    source = {i: s for i, _, s, *_ in rows}
    for r in mixture.shares(docs, whole=True).collect():
        want[r.doc_id] += r.taken
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
    assert got == +want
    for name, words in target.items():
        assert abs(taken[name] - words) <= longest[name] / 2 + 8


def test_empty_and_wordless_tables(spark):
    assert mixture.shares(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixture.shares(spark.createDataFrame([(1, None, "a", "x", 1)], SCHEMA)).collect()] == [0]
