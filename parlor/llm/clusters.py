"""Clustering of vectors around centroids, with integers only.

Components are rounded down to whole 64ths, so that distances, sums and centroids are exact
and reruns agree, however Spark deals the rows out. Everything is a column expression: the
centroids of a round are literal arrays, ``zip_with`` and ``aggregate`` give the distance to
each, and the least struct (distance, number) names the nearest. New centroids come from one
sum for each component, combined inside each task before a shuffle of one row a cluster and
task; only those sums reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.session import materialize

SCALE = 64
DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1

Centroids = list[list[int]]


def _usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the scaled vector of rows whose vector has the right length and only finite components."""
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions)).where(sound)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("vector"))


def _starts(rows: DataFrame, clusters: int, seed: int) -> Centroids:
    """The vectors whose seeded id hashes lowest, in that order; at most ``clusters`` rows reach the driver."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [list(r["vector"]) for r in rows.orderBy(lot, "vector").select("vector").limit(clusters).collect()]


def nearest(vector: Column, centroids: Centroids) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; ties go to the smaller number."""

    def distance(centroid: list[int]) -> Column:
        places = F.lit(centroid).cast("array<bigint>")
        return F.aggregate(F.zip_with(vector, places, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("bigint"), lambda total, d: total + d)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def _moved(rows: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the mean of their vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    assigned = rows.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
    moved = [*centroids]
    for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # one row a cluster
        moved[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(len(centroids[0]))]
    return moved


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED
) -> tuple[DataFrame, Centroids]:
    """Each vector's cluster, and the final centroids (in 64ths).

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns vec_id, cluster
    and distance (squared). Rows without an id, with another number of components, or with a
    null or non-finite one take no part; repeated rows count each time. With fewer vectors
    than ``clusters`` each one starts a cluster, and without any there are no centroids.
    Integers hold components up to about 2 ** 22 in size; larger ones stop the job.
    """
    rows = materialize(_usable(vectors, dimensions))  # read once a round
    centroids = _starts(rows, clusters, seed)
    if not centroids:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    found = rows.select("vec_id", nearest(F.col("vector"), centroids).alias("found"))
    return found.select("vec_id", "found.cluster", "found.distance"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with how tight the clusters are and a digest of each centroid."""
    found, centroids = cluster(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    found = materialize(found)
    spread = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        own([spread.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("bigint").alias("inertia"),
        own(digests, "string").alias("centroid_sha256"),
    )
