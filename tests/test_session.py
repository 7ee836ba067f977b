"""The shared checkpoint folder."""

from __future__ import annotations

from parlor.session import checkpoint_root


def test_checkpoint_folder_stays_the_same(spark):
    first = checkpoint_root(spark)
    assert {checkpoint_root(spark) for _ in range(300)} == {first}
