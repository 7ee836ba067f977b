"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter


def rows_of(df, columns) -> Counter:
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def dicts_of(rows, columns) -> Counter:
    return Counter(tuple(r[c] for c in columns) for r in rows)


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
