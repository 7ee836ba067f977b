"""SimHash groups against a pair-by-pair version over made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from parlor.llm import simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bits string, member string"


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in prints}


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(40)]
    long = [rng.choice(words) for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "ONE", "one", "a b", "A  b", "x" * 50_000, " ".join(long)]
    for _ in range(60):  # near copies of a long text
        copy = list(long)
        copy[rng.randrange(400)] = rng.choice(words)
        texts.append("\n".join(copy))
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 12))) for _ in range(60)]


@pytest.mark.parametrize("crowded", [64, 2])
def test_groups_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", crowded)
    texts = made_up_texts()
    rows = [(i, t, None, None, None, "x", "y") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.bits % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups(prints, 2)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_reach_all_within_distance(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", 3)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(n)) & (1 << 64) - 1 for c in centres for n in (0, 1, 1, 1, 2, 2, 3)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "bits bigint"), max_bits).collect()
    prints = dict(enumerate(sorted(signed)))
    masked = {i: v % (1 << 64) for i, v in prints.items()}
    assert all((r.a % (1 << 64) ^ r.b % (1 << 64)).bit_count() <= max_bits for r in found)
    order = {v: i for i, v in prints.items()}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for r in found:
        x, y = sorted((root(order[r.a]), root(order[r.b])))
        parent[y] = x
    assert {i: root(i) for i in prints} == groups(masked, max_bits)


def test_one_document_of_each_group_stays(spark):
    texts = [(4, "the same text"), (2, "the same text"), (2, "the same text"), (None, "the same text"), (None, "other words here"), (9, None), (8, "")]
    rows = [(i, t, "en", "s", 1, "x", "y") for i, t in texts]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(2, "the same text"), (None, "other words here"), (8, "")}
    assert kept.count() == 3


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
