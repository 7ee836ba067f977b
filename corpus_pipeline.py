"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before has kept, written as Parquet and read
again, so a run can be inspected, and one that was stopped goes on after its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlor.llm import mixture, repeats, simhash, tokens, toxicity
from parlor.llm.documents import read_documents
from parlor.session import run_folder
from parlor.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    judged = toxicity.find_toxic(docs, toxicity.known_toxicity(spark, tables_dir))
    return judged.where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, with the least id, of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that repeat."""
    return repeats.remove_repeats(docs, window=35).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the numbers that bring every source to its target."""
    return mixture.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return tokens.digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents table; each result is a table in ``folder``.

    Stages already finished in that folder are not repeated. Without one, the run gets a new
    folder below the shared checkpoint folder.
    """
    store = Store(spark, folder or run_folder(spark, "corpus"))
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        if store.done(name) is None:
            store.replace(stage(spark, docs, tables_dir), name)
            store.mark_done(name, {})
        docs = store.read(name)
    return docs
