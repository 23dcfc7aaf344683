"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted to a bounded sample, but every vector is placed in a leaf.
A query walks the tree best bin first: a priority queue holds the branches not
taken yet, and the most similar one is always opened next. How many leaves a
search opens is calibrated: the true neighbours of some queries are found by
comparing them with all vectors, and leaves are added until enough of those
neighbours would have been met. The same queries tell how fine the leaves should
be: many small ones where vectors cluster, few large ones where they do not.

Equal vectors are searched once. Of each group of copies only the smallest ids
can be among anyone's nearest, so a frequent vector costs no more than others.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwise.operators.storage import checkpoint

#: Vectors that the tree is fitted to at most.
SAMPLE_ROWS = 20_000
#: Queries whose true neighbours set the number of leaves to open.
CALIBRATION_QUERIES = 200
_BRANCHES = 8
_LEAF_SAMPLE = 40
#: Numbers of parts into which leaves may divide the sample; the cheapest to search is taken.
_LEAF_PARTS = (8, 32, 128, 512)
#: Sending a query to a leaf takes about as long as comparing it with this many vectors.
_VISIT_COST = 200
#: Vectors, and queries, that one task compares at most.
_BLOCK_ROWS = 20_000


@dataclass
class Tree:
    """Nodes by number: centres of the children, the children's numbers (a leaf has none), and vectors of the sample.

    Children have larger numbers than their parent.
    """

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    held: list[int] = field(default_factory=list)

    def coarser(self, enough: int) -> tuple[Tree, np.ndarray]:
        """The tree without splits of nodes that hold at most ``enough``, and the leaf that each old node is in."""
        within, children = np.arange(len(self.children)), list(self.children)
        for node, below in enumerate(self.children):
            if self.held[node] <= enough:
                within[below] = within[node]
                children[node] = []
        return Tree(self.centres, children, self.held), within

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(-1.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for near, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heapq.heappush(queue, (-near, child))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        at = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if self.children[node]:
                held = np.flatnonzero(at == node)
                at[held] = np.array(self.children[node])[(vectors[held] @ self.centres[node].T).argmax(1)] if len(held) else 0
                open_nodes.extend(self.children[node])
        return at


def fit_tree(sample: np.ndarray, seed: int = 1) -> Tree:
    """Split unit vectors by spherical k-means again and again, until leaves are small."""
    draw = np.random.default_rng(seed)
    tree = Tree([np.zeros((0, sample.shape[1]))], [[]], [len(sample)])
    todo = [(0, sample)]
    while todo:
        node, held = todo.pop()
        if len(held) <= _LEAF_SAMPLE:
            continue
        centres = held[draw.choice(len(held), _BRANCHES, replace=False)]
        for _ in range(10):
            nearest = (held @ centres.T).argmax(1)
            sums = np.stack([held[nearest == k].sum(0) for k in range(_BRANCHES)])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
        nearest = (held @ centres.T).argmax(1)
        if len(kept := np.unique(nearest)) < 2:
            continue
        tree.centres[node] = centres[kept]
        for k in kept:
            tree.children[node].append(len(tree.children))
            todo.append((len(tree.children), held[nearest == k]))
            tree.centres.append(np.zeros((0, sample.shape[1])))
            tree.children.append([])
            tree.held.append(int((nearest == k).sum()))
    return tree


@dataclass(frozen=True)
class Search:
    """How to search a table: the tree, the leaf that each node of the fitted tree is in, leaves to open, and the mean number of vectors met."""

    tree: Tree
    within: np.ndarray
    opened: int
    met: float


def plan_search(tree: Tree, sizes: np.ndarray, queries: np.ndarray, wanted: list[tuple[int, int]], recall: float) -> Search:
    """The cheapest way to meet the share ``recall`` of the wanted neighbours.

    ``sizes`` has the vectors of the whole table by node, ``queries`` are unit
    vectors, and ``wanted`` pairs a query's number with the node of a true neighbour.
    """
    best, least = None, float("inf")
    for parts in _LEAF_PARTS:
        coarse, within = tree.coarser(tree.held[0] // parts)
        size = np.bincount(within, sizes, len(sizes))
        orders = [list(coarse.leaves(q)) for q in queries]
        places = [{leaf: n for n, leaf in enumerate(order, 1)} for order in orders]
        needed = sorted(places[q][within[node]] for q, node in wanted)
        opened = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1
        met = np.array([size[order[:opened]].sum() for order in orders]).mean()
        visits = np.array([np.ceil(size[order[:opened]] / _BLOCK_ROWS).sum() for order in orders]).mean()
        if (cost := met + _VISIT_COST * visits) < least:
            best, least = Search(coarse, within, opened, float(met)), cost
    return best


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_rows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k rows of largest cosine for each query, ties to smaller ids: (query index, row index, cosine).

    A matrix product finds who may be among them; their cosines are then taken
    one by one, so they do not depend on what else is compared.
    """
    units, lengths = _unit(rows), np.linalg.norm(rows, axis=1)
    found = []
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        rough = _unit(some) @ units.T
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(some), -2.0)
        q, r = np.nonzero(rough >= least[:, None] - 1e-12)
        exact = (some[q] * rows[r]).sum(1) / (np.linalg.norm(some, axis=1)[q] * lengths[r])
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < k] + start, r[rank < k], exact[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _best(found: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), "candidate")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5, recall: float = 0.98) -> DataFrame:
    """The k nearest other rows, by cosine, of each row whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id (integer) and embedding (array of numbers). Returns
    query_id, rank (from 1), vec_id and score, nearest first and ties to the
    smaller vec_id; fewer than k rows if there are fewer candidates. Vectors that
    are null, zero or have null or non-finite components take no part, nor do
    those of another length than most. Rows with a null vec_id are ignored, as
    are other columns. At least the share ``recall`` of true neighbours is
    found for the calibration queries.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(F.col("vec_id").isNotNull() & usable)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("embedding") == (sizes.size if sizes else 0))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1)
    distinct = checkpoint(first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("candidate", F.col("ids")[0]))
    asked = rows.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    asked = checkpoint(asked.join(distinct.select("embedding", F.col("candidate").alias("query")), "embedding"))
    queries = asked.dropDuplicates(["query"]).select("query", "embedding")
    out = "query_id long, rank int, vec_id long, score double"
    if not distinct.limit(1).count() or not queries.limit(1).count():
        return spark.createDataFrame([], out)

    tree = fit_tree(_unit(_matrix(distinct.orderBy(F.xxhash64("candidate")).limit(SAMPLE_ROWS).select("embedding").toArrow().column(0))))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.place(_unit(_matrix(batch.column("embedding")))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = checkpoint(distinct.select("candidate", "embedding").mapInArrow(place, f"candidate long, embedding {kind}, leaf long"))

    tried = queries.orderBy(F.xxhash64("query")).limit(CALIBRATION_QUERIES).toArrow()
    tried_ids, tried_vectors = tried.column("query").to_numpy(), _matrix(tried.column("embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, leaves = batch.column("candidate").to_numpy(), batch.column("leaf").to_numpy()
                q, r, score = nearest_rows(tried_vectors, _matrix(batch.column("embedding")), ids, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (q, ids[r], score, leaves[r])], ["query", "candidate", "score", "leaf"])

    true = placed.mapInArrow(compare, "query long, candidate long, score double, leaf long")
    wanted = [(r.query, r.leaf) for r in _best(true, "query", k + 1).collect() if r.candidate != tried_ids[r.query]]
    sizes = np.zeros(len(tree.children))
    for r in placed.groupBy("leaf").count().collect():  # a row per leaf
        sizes[r.leaf] = r["count"]
    plan = plan_search(tree, sizes, _unit(tried_vectors), wanted, recall)
    shared_plan = spark.sparkContext.broadcast(plan)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, opened = shared_plan.value.tree, shared_plan.value.opened
        for batch in batches:
            leaves = [list(itertools.islice(tree.leaves(v), opened)) for v in _unit(_matrix(batch.column("embedding")))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        q = r = np.zeros(0, np.int64)
        score, ids, names = np.zeros(0), held.column("candidate").to_numpy(), asking.column("query").to_numpy()
        if len(ids) and len(names):
            q, r, score = nearest_rows(_matrix(asking.column("embedding")), _matrix(held.column("embedding")), ids, k + 1)
        return pa.table({"query": names[q], "candidate": ids[r], "score": score})

    visits = checkpoint(queries.mapInArrow(visit, f"query long, embedding {kind}, leaves array<long>"))
    asks = {r.leaf: r["count"] for r in visits.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()}
    totals = np.bincount(plan.within, sizes, len(sizes))
    nodes = [(n, int(leaf), math.ceil(totals[leaf] / _BLOCK_ROWS), math.ceil(asks[leaf] / _BLOCK_ROWS)) for n, leaf in enumerate(plan.within.tolist()) if sizes[n] and leaf in asks]
    cells = spark.createDataFrame(nodes, "node long, leaf long, blocks int, parts int")
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    number = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    dealt = placed.withColumnRenamed("leaf", "node").join(F.broadcast(cells), "node").withColumn("block", number("candidate", "blocks")).withColumn("part", numbers("parts"))
    asking = visits.select("query", "embedding", F.explode("leaves").alias("leaf")).join(F.broadcast(cells.drop("node").distinct()), "leaf")
    asking = asking.withColumn("part", number("query", "parts")).withColumn("block", numbers("blocks"))
    cell, columns = ("leaf", "block", "part"), ("embedding", "leaf", "block", "part")
    met = asking.select("query", *columns).groupBy(*cell).cogroup(dealt.select("candidate", *columns).groupBy(*cell)).applyInArrow(search, "query long, candidate long, score double")

    near = _best(met, "query", k + 1).join(distinct.select("candidate", "ids"), "candidate").select("query", "score", F.explode("ids").alias("candidate"))
    near = asked.select("query_id", "query").join(near, "query").filter("candidate <> query_id")
    return _best(near, "query_id", k).select("query_id", "rank", F.col("candidate").alias("vec_id"), "score")
