"""Removal of repeated passages against a window-by-window version over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parlor.llm.repeats import remove_repeats

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, start int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(texts: list[str | None], window: int) -> list[list[str]]:
    seen = Counter(tuple(w[i : i + window]) for w in map(words_of, texts) for i in range(len(w) - window + 1))
    kept = []
    for words in map(words_of, texts):
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def made_up_texts(window: int) -> list[str | None]:
    rng = random.Random(window)
    fresh = lambda n: [f"é{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(window + extra) for extra in (-1, 0, 1, 3, window, 5 * window)]
    texts: list[str | None] = [None, "", "  \n", "x", "a " * 400, "a b " * 40, "y" * 30_000, " ".join(fresh(window))]
    for _ in range(60):
        parts = [fresh(rng.randrange(0, 2 * window))]
        for _ in range(rng.randrange(0, 3)):
            passage = list(rng.choice(passages))
            if passage and rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            parts += [passage, fresh(rng.randrange(0, 9))]
        texts.append(" " * rng.randrange(2) + rng.choice([" ", "\n", " \t "]).join(sum(parts, [])))
    return texts + texts[-4:]


@pytest.mark.parametrize("window", [35, 6, 2, 1])
def test_words_match_plain_windows(spark, window):
    texts = made_up_texts(window)
    rows = [(i, t, "en", "s", 1, "x", 5) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()}
    kept = expected(texts, window)
    assert {i: words_of(r.text) for i, r in found.items()} == dict(enumerate(kept))
    assert all(r.n_words == len(words_of(texts[i])) and r.n_removed == r.n_words - len(kept[i]) for i, r in found.items())
    assert all((r.text is None) == (texts[i] is None) and (r.n_removed or r.text == texts[i]) for i, r in found.items())


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (None, text + " end"), (None, None), (2, "short text")]
    result = remove_repeats(spark.createDataFrame([(i, t, None, None, None, "x", 5) for i, t in rows], SCHEMA))
    assert result.columns == [f.split()[0] for f in SCHEMA.split(", ")] + ["n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.text or "", r.n_removed) for r in result.collect()) == [
        (0, "", 0), (0, "end", 40), (1, "", 40), (1, "", 40), (2, "short text", 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
