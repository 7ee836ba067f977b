"""Helpers for the documents table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def row_key() -> Column:
    """A 64-bit name of a row from its id and text.

    Ids may be missing or repeated; only rows equal in both id and text share a key, and
    those get the same result from every operator here. Among ten billion documents about
    three pairs share a key by chance.
    """
    return F.xxhash64("doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """Documents as row_key, text and rest, a struct of all other columns.

    Whatever a caller's columns are called, they can't clash with those of an operator.
    """
    rest = [c for c in docs.columns if c != "text"]
    return docs.select(row_key().alias("row_key"), "text", F.struct(*rest).alias("rest"))


def unpacked(rows: DataFrame, like: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Undo ``packed``: the columns of ``like``, then those ``added``, which replace any of the same name."""
    own = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in like.columns if c not in added]
    return rows.select(*own, *added)


def in_training_fold() -> Column:
    """True for the two thirds of documents that models learn from; never for one without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1, F.lit(False))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and its length, other columns as they are."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else changed
