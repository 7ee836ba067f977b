"""Connected components of rows linked by shared attribute values.

Rows sharing a value of any link attribute belong together, transitively. Rows are
never paired with each other: each distinct attribute value becomes a vertex whose
integer id is derived from the data (the least row id that carries the value, times
the number of link attributes, plus the attribute's index, so ids are unique). A row with two or more values adds
edges between them. Components of this vertex graph are found with the alternating
large-star / small-star algorithm (Kiveris et al., 2014), which needs O(log^2 n)
rounds of aggregate-and-join. A large star (one value shared by a third of the rows) is
combined before its shuffle when aggregated, and its join partition can be split over
tasks (``split_join``). Each round's edges are
checkpointed to the shared checkpoint folder to cut lineage and survive lost
executors. The least vertex id of a component encodes its least row id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.operators.skew import split_join
from parlor.session import checkpoint_root, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return split_join(both, least, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = split_join(down, least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    roots = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(roots).where(F.col("a") != F.col("b")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every child has exactly one parent and no parent is itself a child:
    then every component is one star on its least id."""
    down = edges.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    children = down.select(F.col("child").alias("parent")).distinct()
    if split_join(down, children, "parent", "left_semi").limit(1).count() > 0:
        return False
    parents = down.groupBy("child").agg(F.count_distinct("parent").alias("n"))
    return parents.where(F.col("n") > 1).limit(1).count() == 0


def component_of(edges: DataFrame) -> DataFrame:
    """Per vertex on any edge: (vertex, component) where component is the least vertex id."""
    checkpoint_root(edges.sparkSession)
    current = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        if _is_forest_of_stars(current):
            break
    down = current.select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("component"))
    roots = down.select(F.col("component").alias("vertex"), "component").distinct()
    return down.unionByName(roots).distinct()


def connected_components(rows: DataFrame, id_col: str, link_cols: list[str]) -> DataFrame:
    """Per row: ``id_col``, group_id (least id in its component) and group_size.

    ``link_cols`` are text columns; rows with equal non-null values in the same column
    are linked. ``id_col`` must be a non-negative unique integer. A row with no link
    is its own group of one.
    """
    links = len(link_cols)
    # The input feeds several branches and every round; materialize it once.
    rows = materialize(rows.select(id_col, *link_cols))
    values = [
        rows.where(F.col(c).isNotNull()).select(id_col, F.lit(i).alias("kind"), F.col(c).alias("value"))
        for i, c in enumerate(link_cols)
    ]
    attach = reduce(lambda x, y: x.unionByName(y), values)
    vertex_ids = attach.groupBy("kind", "value").agg(
        (F.min(id_col) * links + F.col("kind")).alias("vertex")
    )
    row_vertex = split_join(attach, vertex_ids, ["kind", "value"]).select(id_col, "vertex")
    per_row = row_vertex.groupBy(id_col).agg(F.collect_set("vertex").alias("vs"))
    # Each row carries at most one value per link column, so its vertex set is bounded.
    edges = per_row.where(F.size("vs") >= 2).select(
        F.explode(
            F.transform(F.slice(F.array_sort("vs"), 2, links), lambda x: F.struct(F.array_min("vs").alias("a"), x.alias("b")))
        ).alias("e")
    ).select("e.a", "e.b")
    comp = component_of(edges)
    labelled = split_join(row_vertex, comp, "vertex", "left").select(
        id_col, F.coalesce("component", "vertex").alias("component")
    )
    row_group = labelled.groupBy(id_col).agg(F.min("component").alias("component"))
    grouped = rows.select(id_col).join(row_group, id_col, "left").select(
        id_col,
        F.coalesce(F.floor(F.col("component") / links).cast("bigint"), F.col(id_col).cast("bigint")).alias("group_id"),
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return split_join(grouped, sizes, "group_id").select(id_col, "group_id", F.col("group_size").cast("bigint"))
