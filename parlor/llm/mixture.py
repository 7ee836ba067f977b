"""Mixing sources to target weights, in blocks allotted by Sainte-Laguë's highest quotients.

A source's target is its weighted share of all words, at most ``repeats`` times its own; what
such a limit cuts off goes to the other sources by weight. The mix is counted in blocks of
equal size. Blocks are allotted to sources, and each source's blocks to its shards, by
highest quotients: a party with k blocks bids its size divided by 2 k + 1 for the next.
Within a shard, documents are lined up in a seeded order and the shard's blocks are taken
from the front, beginning again at the end of the line. The mixed corpus has whole documents
only: one in which a shard's blocks end is taken or left out, and what that adds or lacks is
made up for in the source's other shards.

The number of shards and the words in a shard both grow with the square root of the corpus,
so neither the table of quotas nor any one shard becomes large, and a source that holds a
third of all documents is spread over all shards.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor.llm.documents import packed, read_documents, row_key, unpacked
from parlor.llm.words import GAP
from parlor.session import materialize

BLOCK_WORDS = 4
WEIGHTS = (5, 2, 1)
SEED = 20


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    gaps = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " "))
    return F.when(gaps == "", 0).otherwise(F.length(gaps) - F.length(F.replace(gaps, F.lit(" "))) + 1).cast("bigint")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3) -> DataFrame:
    """Per source (source, source_size): its target, a share of all words.

    Sources in code point order, null last, weigh ``weights`` in turn. Sources reach their
    limit in order of limit by weight, so the level at which the others share what is left
    follows from running sums. One row per source is all that is sorted here.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    limit = F.lit(repeats) * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(limit).over(before), F.lit(0))  # words of the sources that reach their limit earlier
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / others
    shared = weighed.withColumn("level", level).withColumn("limited", limit <= F.col("level") * F.col("weight"))
    open_level = F.min(F.when(~F.col("limited"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return shared.withColumn("target", F.when(F.col("limited"), limit).otherwise(open_level * F.col("weight")).cast("double")).drop(
        "level", "limited", "weight"
    )


def apportion(parties: DataFrame, group: list[str], key: list[str], size: str, seats: str) -> DataFrame:
    """Allot each group's seats to its parties by highest quotients (column ``quota``); ties go to the lesser key.

    ``seats`` is the same in all rows of a group. Only the last few seats need bids: with
    divisors on either side of the final one, rounding gives every party a sure number and a
    greatest possible number of seats, which differ by about two a party in all.
    """
    own = Window.partitionBy(*group)
    total, n = F.sum(size).over(own), F.count(F.lit(1)).over(own)
    share = lambda count: F.floor(F.when(F.col("_total") > 0, F.col(size) * F.greatest(count, F.lit(0)) / F.col("_total")).otherwise(0) + 0.5)
    bounded = parties.withColumn("_total", total).withColumn("_n", n)
    bounded = bounded.withColumn("_sure", share(F.col(seats) - F.col("_n") / 2 - 1)).withColumn("_most", share(F.col(seats) + F.col("_n") / 2 + 1))
    left = F.col(seats) - F.sum("_sure").over(own)
    bounded = bounded.withColumn("_left", left)
    bids = bounded.where("_most > _sure").select(*group, *key, "_left", size, F.explode(F.sequence(F.col("_sure"), F.col("_most") - 1)).alias("_k"))
    rank = F.row_number().over(own.orderBy((F.col(size) / (2 * F.col("_k") + 1)).desc(), *key, "_k"))
    won = bids.withColumn("_rank", rank).where("_rank <= _left").groupBy(*group, *key).agg(F.count(F.lit(1)).alias("_won"))
    joined = bounded.join(won, [*group, *key], "left")
    return joined.withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0))).select(*parties.columns, "quota")


def settle_edges(edges: DataFrame) -> DataFrame:
    """Which documents to take whole of those in which a shard's blocks end.

    ``edges`` has group, shard, size and part, the words up to the end of the blocks; there is one
    row a shard. A source owes the sum of its parts: documents that fit into what is still owed are
    taken, then the best fitting of the others if that brings the total nearer.
    """

    def settle(own: pd.DataFrame) -> pd.DataFrame:
        own, owed, taken = own.sort_values("shard"), int(own["part"].sum()), []
        sizes = own["size"].tolist()
        for size in sizes:
            taken.append(size <= owed)
            owed -= size * taken[-1]
        miss, last = min((abs(owed - size), i) for i, size in enumerate(sizes) if not taken[i])  # parts are shorter than documents
        taken[last] = miss < owed
        return own[["group", "shard"]].assign(edge_taken=taken)

    return edges.groupBy("group").applyInPandas(settle, "group string, shard long, edge_taken boolean")


def shares(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3, seed: int = SEED, whole: bool = False
) -> DataFrame:
    """How many of its words, repeats counted, the mix takes from each document.

    Returns doc_id, row_key, size, source_size, target (of the document's source) and taken,
    at most ``repeats`` times size. With ``whole``, taken is a multiple of size; sources of few
    documents then miss their target by up to half a document. A null source is a source of its own; a null or
    empty text has size 0 and gives nothing. The same rows always give the same mix.
    """
    # A null source is told from one with an empty name.
    group = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    slim = materialize(
        docs.select("doc_id", row_key().alias("row_key"), "source", group.alias("group"), word_count(F.col("text")).alias("size"))
    )
    words = slim.agg(F.sum("size")).first()[0] or 0
    n_shards = math.isqrt(words // 4096) + 1
    sharded = slim.withColumn("shard", F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(n_shards)))

    cells = materialize(sharded.groupBy("group", "source", "shard").agg(F.sum("size").alias("shard_size")))
    sources = targets(cells.groupBy("group", "source").agg(F.sum("shard_size").alias("source_size")), weights, repeats)
    blocks = F.lit(words // BLOCK_WORDS)
    by_source = apportion(sources.withColumn("mix", F.lit(0)).withColumn("blocks", blocks), ["mix"], ["group"], "target", "blocks")
    allotted = by_source.select("group", "source_size", "target", F.col("quota").alias("blocks"))
    by_shard = apportion(cells.drop("source").join(allotted, "group"), ["group"], ["shard"], "shard_size", "blocks")
    quotas = by_shard.select("group", "shard", "shard_size", "source_size", "target", (F.col("quota") * BLOCK_WORDS).alias("quota"))

    line = Window.partitionBy("group", "shard").orderBy(F.xxhash64("row_key", F.lit(seed + 1)), "row_key")
    ends = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sharded.join(quotas, ["group", "shard"]).withColumn("begins", ends - F.col("size"))
    quota = F.least(F.col("quota"), F.lit(repeats) * F.col("shard_size"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(quota / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", quota - rounds * F.col("shard_size") - F.col("begins")))
    own = ["doc_id", "row_key", "size", "source_size", "target"]
    if not whole:
        return placed.select(*own, (rounds * F.col("size") + part).cast("bigint").alias("taken"))
    placed = materialize(placed.select(*own, "group", "shard", rounds.alias("rounds"), part.cast("bigint").alias("part")))
    cut = (F.col("part") > 0) & (F.col("part") < F.col("size"))
    edges = settle_edges(placed.where(cut).select("group", "shard", "size", "part"))
    more = F.when(cut, F.col("edge_taken")).otherwise(F.col("part") > 0).cast("int")
    taken = (F.col("size") * (F.col("rounds") + more)).cast("bigint")
    return placed.join(edges, ["group", "shard"], "left").select(*own, taken.alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = 3, seed: int = SEED) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: every document as often as the mix takes it."""
    taken = shares(docs, weights, repeats, seed, whole=True).groupBy("row_key").agg(F.sum("taken").alias("taken"), F.first("size").alias("size"))
    rows = packed(docs).dropDuplicates(["row_key"]).join(taken.where("taken > 0"), "row_key")
    times = F.floor(F.col("taken") / F.col("size")).cast("int")
    return unpacked(rows.select("text", "rest", F.explode(F.array_repeat(F.lit(0), times))), docs)


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document, beside its source's size and target."""
    return shares(read_documents(spark, tables_dir)).drop("row_key")
