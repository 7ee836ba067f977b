"""Exact top-k search by inner product, with one k-d tree for each shard of vectors.

Components are rounded down to whole 1024ths, so scores are integers. The splits of one
k-d tree over a sample deal all vectors to cells, so that a cell's vectors lie together; a
cell with too many is dealt to several shards by hash. Each shard's vectors are split at medians into a balanced
tree whose nodes keep their tight bounding box. The largest inner product a box allows
bounds all scores in it; nodes are visited best first, for a block of queries at a time, and
skipped once their bound is below the k-th score found so far. Queries search their own
shard first. They then go, with that k-th score, only to cells whose box may hold better
ones. No vector is left out, so results are exact.

Where boxes rule out little, as for vectors spread evenly over many dimensions, all queries
meet all vectors. They meet in tiles of many shards' queries and several shards' vectors,
so that neither side is copied to every part of the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor.session import materialize

SCALE = 1024
SAMPLE = 1 << 14  # vectors that the cells' splits are taken from
BOX_NUMBERS = 1 << 16  # cells times dimensions, at most: what the boxes sent to all tasks hold
SHARD_ROWS = 8192
HOSTS = 8  # shards of one cell that are searched together
WAVE = 1024  # shards whose queries travel together
BLOCK = 1024  # queries that walk through a tree together
LEAF_ROWS = 256

_TREE = (
    "dims int, cell int, part int, ids binary, vectors binary, lows binary, highs binary, "
    "box array<struct<low:double,high:double>>, query_ids binary, queries binary, least binary"
)
_VISITORS = "dims int, wave int, cell int, parts int, query_ids binary, queries binary, least binary"


class Splits:
    """The top of a k-d tree: an implicit binary tree of axes and values that deals vectors to 2 ** depth cells."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.depth = max(0, cells - 1).bit_length()
        self.axes, self.values = np.zeros((2, (1 << self.depth) - 1))
        self.axes = self.axes.astype(np.int64)
        held = [sample]
        for node in range(len(self.axes)):
            own = held[node]
            if len(own):
                self.axes[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
                self.values[node] = np.median(own[:, self.axes[node]])
            right = own[:, self.axes[node]] > self.values[node]
            held += [own[~right], own[right]]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), dtype=np.int64)
        for _ in range(self.depth):
            right = vectors[np.arange(len(vectors)), self.axes[node]] > self.values[node]
            node = 2 * node + 1 + right
        return node - ((1 << self.depth) - 1)


class Tree:
    """Vectors in leaf order; node i of the implicit binary tree has children 2 i + 1 and 2 i + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lows: np.ndarray | None = None, highs: np.ndarray | None = None):
        self.ids, self.vectors = ids, vectors
        depth = max(0, (max(1, len(ids)) - 1) // LEAF_ROWS).bit_length()
        self.inner = (1 << depth) - 1
        self.ranges = [(0, len(ids))]
        for node in range(self.inner):
            begin, end = self.ranges[node]
            self.ranges += [(begin, (begin + end) // 2), ((begin + end) // 2, end)]
        if lows is None:
            self._arrange()
            lows = np.array([vectors[begin:end].min(axis=0) for begin, end in self.ranges])
            highs = np.array([vectors[begin:end].max(axis=0) for begin, end in self.ranges])
        self.lows, self.highs = lows, highs

    def _arrange(self) -> None:
        """Order the vectors so that every node is split at the median of its widest dimension."""
        for begin, end in self.ranges[: self.inner]:
            own = self.vectors[begin:end]
            widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            order = np.argsort(own[:, widest], kind="stable")
            self.vectors[begin:end], self.ids[begin:end] = own[order], self.ids[begin:end][order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best k; ``least`` is a k-th score known before, and is raised."""
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        bounds = best_scores(queries, self.lows, self.highs)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            active = np.flatnonzero(bounds[:, node] >= least)
            if not len(active):
                continue
            if node < self.inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-float(bounds[active, child].max()), child))
                continue
            begin, end = self.ranges[node]
            found = queries[active] @ self.vectors[begin:end].T
            found[query_ids[active][:, None] == self.ids[None, begin:end]] = -np.inf
            better = found.max(axis=1) >= least[active]
            active, found = active[better], found[better]
            found = np.concatenate([scores[active], found], axis=1)
            named = np.concatenate([ids[active], np.broadcast_to(self.ids[begin:end], (len(active), end - begin))], axis=1)
            best = np.lexsort((named, -found), axis=1)[:, :k]
            scores[active], ids[active] = np.take_along_axis(found, best, 1), np.take_along_axis(named, best, 1)
            least[active] = np.maximum(least[active], scores[active, -1])
        return scores, ids


def best_scores(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """The largest inner product of each query with any vector in each box."""
    return np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T


def _matrix(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(-1, columns)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def in_cells(usable: DataFrame) -> DataFrame:
    """The vectors with dims and cell, and part: the shard of the cell that each belongs to."""
    n = usable.count()
    share = min(1.0, SAMPLE / max(1, n))
    sample = usable.where(F.pmod(F.xxhash64("vec_id", "embedding", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()
    splits = {}
    for dims, own in sample.groupby(sample["embedding"].map(len)):
        cells = min(int(len(own) / share) // SHARD_ROWS + 1, max(1, BOX_NUMBERS // dims), len(own))
        splits[dims] = Splits(np.stack(own["embedding"].to_numpy()), cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = pa.compute.list_value_length(vectors).to_numpy()
            flat, first = vectors.flatten().to_numpy(), np.cumsum(sizes) - sizes
            cell = np.zeros(len(sizes), dtype=np.int32)
            for dims in np.unique(sizes):
                if dims in splits:
                    at = np.flatnonzero(sizes == dims)
                    cell[at] = splits[dims].cells(flat[first[at][:, None] + np.arange(dims)])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), vectors, pa.array(sizes), pa.array(cell)], ["vec_id", "embedding", "dims", "cell"])

    dealt = usable.mapInArrow(run, "vec_id bigint, embedding array<double>, dims int, cell int")
    sizes = dealt.groupBy("dims", "cell").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("parts"))  # one row a cell
    # Ids that repeat with other vectors are dealt out too.
    part = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts")).cast("int")
    return dealt.join(F.broadcast(sizes), ["dims", "cell"]).withColumn("part", part).drop("parts")


def top_k(vectors: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """The k best-scoring other rows for each row whose vec_id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the lesser vec_id, and
    fewer than k rows come only if there are no more. Rows without an id or vector, with an
    empty one, or with a null or non-finite component take no part; vectors of different
    lengths aren't compared; rows that repeat both id and vector count once. Scores must
    stay below 2 ** 53 to be exact.
    """
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = materialize(usable.where("vec_id is not null and size(embedding) > 0").where(sound).distinct())

    def build(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id", kind="stable")
        tree = Tree(own["vec_id"].to_numpy(np.int64).copy(), np.floor(np.stack(own["embedding"].to_numpy()) * SCALE))
        asks = tree.ids % every == 0
        query_ids, queries = tree.ids[asks], tree.vectors[asks]
        least = np.full(len(queries), -np.inf)
        for at in range(0, len(queries), BLOCK):
            tree.search(query_ids[at : at + BLOCK], queries[at : at + BLOCK], least[at : at + BLOCK], k)
        place = [int(own[c].iloc[0]) for c in ("dims", "cell", "part")]
        box = [{"low": low, "high": high} for low, high in zip(tree.lows[0], tree.highs[0])]
        packed = [x.tobytes() for x in (tree.ids, tree.vectors, tree.lows, tree.highs)]
        return pd.DataFrame([[*place, *packed, box, *(x.tobytes() for x in (query_ids, queries, least))]], columns=_names(_TREE))

    trees = materialize(in_cells(usable).groupBy("dims", "cell", "part").applyInPandas(build, _TREE))
    edges = trees.select("dims", "cell", "part", F.posexplode("box").alias("axis", "edge")).groupBy("dims", "cell", "axis")
    edges = edges.agg(F.min("edge.low").alias("low"), F.max("edge.high").alias("high"), F.max("part").alias("part"))
    boxes = {}  # by dims: cells, their number of parts, and their boxes; BOX_NUMBERS bounds them
    for dims, own in edges.toPandas().sort_values(["cell", "axis"]).groupby("dims"):
        firsts = own[own["axis"] == 0]
        boxes[dims] = (firsts["cell"].to_numpy(), firsts["part"].to_numpy() + 1, *(own[c].to_numpy().reshape(-1, dims) for c in ("low", "high")))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, wave, *packed in batch.itertuples(index=False):
                query_ids, queries, least = np.frombuffer(packed[0], dtype=np.int64), _matrix(packed[1], dims), np.frombuffer(packed[2])
                cells, parts, lows, highs = boxes[dims]
                hopeful = best_scores(queries, lows, highs) >= least[:, None]
                sent = [
                    [dims, wave, int(cells[i]), int(parts[i]), *(x[hopeful[:, i]].tobytes() for x in (query_ids, queries, least))]
                    for i in np.flatnonzero(hopeful.any(axis=0))
                ]
                yield pd.DataFrame(sent, columns=_names(_VISITORS))

    def visit(trees: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3), dtype=np.int64)]
        if len(trees) and len(visitors):
            dims = int(trees["dims"].iloc[0])
            query_ids = np.frombuffer(b"".join(visitors["query_ids"]), dtype=np.int64)
            queries, least = _matrix(b"".join(visitors["queries"]), dims), np.frombuffer(b"".join(visitors["least"])).copy()
            for ids, *packed in trees[["ids", "vectors", "lows", "highs"]].itertuples(index=False):
                tree = Tree(np.frombuffer(ids, dtype=np.int64), *(_matrix(x, dims) for x in packed))
                for at in range(0, len(queries), BLOCK):
                    own = slice(at, at + BLOCK)
                    scores, best = tree.search(query_ids[own], queries[own], least[own], k)
                    row, column = np.nonzero(np.isfinite(scores) & (scores >= least[own, None]))
                    found.append(np.stack([query_ids[own][row], best[row, column], scores[row, column].astype(np.int64)], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])

    waves = trees.count() // WAVE + 1
    wave = F.pmod(F.hash("cell", "part"), F.lit(waves)).alias("wave")
    asking = trees.where(F.length("query_ids") > 0).select("dims", wave, "query_ids", "queries", "least")
    group = F.explode(F.sequence(F.lit(0), F.floor((F.col("parts") - 1) / HOSTS).cast("int"))).alias("group")
    visitors = asking.mapInPandas(send, _VISITORS).select("dims", "cell", "wave", group, "query_ids", "queries", "least")
    hosts = trees.select(
        "dims", "cell", F.floor(F.col("part") / HOSTS).cast("int").alias("group"), "ids", "vectors", "lows", "highs",
        F.explode(F.sequence(F.lit(0), F.lit(waves - 1))).alias("wave"),
    )
    meeting = ["dims", "cell", "group", "wave"]
    found = hosts.groupBy(*meeting).cogroup(visitors.groupBy(*meeting)).applyInPandas(visit, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-scoring vectors for every hundredth one."""
    return top_k(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"), k=10, every=100)
