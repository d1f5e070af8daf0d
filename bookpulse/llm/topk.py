"""Exact search for the largest inner products with an M-tree.

All vectors get one more component that makes them equally long, so that the largest inner product is the smallest
distance. Vectors lie in leaf pages; each page and each inner node has a centre, a covering radius, and its distance
from its parent's centre. A search opens the nearest node first and uses the triangle inequality on the stored distances
to pass over nodes and vectors without computing their own.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookpulse.sources.tables import materialize

PAGE, FANOUT, SLACK = 256, 12, 1e-6


class MTree:
    """A paged metric tree over the rows of ``points``, with ``ids`` to break ties."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        norms = (points**2).sum(axis=1)
        self.top = float(norms.max())
        full = np.concatenate([points, np.sqrt(self.top - norms)[:, None]], axis=1)
        self.ids, self.points, self.nodes = ids, points, []
        self._grow(full, np.arange(len(ids)), np.random.default_rng(1))

    def _grow(self, full: np.ndarray, rows: np.ndarray, rng: np.random.Generator, parent: np.ndarray | None = None) -> int:
        centre = full[rows].mean(axis=0)
        away = np.linalg.norm(full[rows] - centre, axis=1)
        number = len(self.nodes)
        from_parent = 0.0 if parent is None else float(np.linalg.norm(centre - parent))
        node = {"centre": centre, "radius": float(away.max()), "from_parent": from_parent}
        self.nodes.append(node)
        if len(rows) <= PAGE:
            order = np.argsort(away, kind="stable")
            node |= {"ids": self.ids[rows[order]], "points": self.points[rows[order]], "away": away[order]}
            return number
        pivots = full[rng.choice(rows, FANOUT, replace=False)]
        nearest = ((pivots**2).sum(axis=1) - 2 * full[rows] @ pivots.T).argmin(axis=1)
        parts = [rows[nearest == k] for k in range(FANOUT) if (nearest == k).any()]
        if len(parts) == 1:  # equal vectors
            parts = np.array_split(rows, FANOUT)
        children = [self._grow(full, part, rng, centre) for part in parts]
        node |= {"children": children, "radii": np.array([self.nodes[c]["radius"] for c in children]),
                 "from_here": np.array([self.nodes[c]["from_parent"] for c in children]),
                 "centres": np.array([self.nodes[c]["centre"] for c in children])}
        return number

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` largest inner products with ``query``, ties to smaller ids, without id ``own``."""
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        length = float(query @ query) + self.top
        full, reach = np.append(query, 0.0), np.inf
        start = float(np.linalg.norm(full - self.nodes[0]["centre"]))
        queue = [(max(0.0, start - self.nodes[0]["radius"]), 0, start)]
        while queue:
            bound, number, away = heapq.heappop(queue)
            if bound > reach:
                break
            node = self.nodes[number]
            if "children" in node:
                near = np.flatnonzero(np.abs(away - node["from_here"]) - node["radii"] <= reach)
                gaps = np.sqrt(((node["centres"][near] - full) ** 2).sum(axis=1))
                for i, gap in zip(near.tolist(), gaps.tolist(), strict=True):
                    if gap - node["radii"][i] <= reach:
                        heapq.heappush(queue, (max(0.0, gap - node["radii"][i]), node["children"][i], gap))
                continue
            a, b = np.searchsorted(node["away"], [away - reach, away + reach + SLACK])
            scores, ids = node["points"][a:b] @ query, node["ids"][a:b]
            keep = ids != own
            if len(best) == k:
                keep &= scores >= best[-1]
            if keep.any():
                best, best_ids = np.append(best, scores[keep]), np.append(best_ids, ids[keep])
                order = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[order], best_ids[order]
                if len(best) == k:
                    reach = np.sqrt(max(0.0, length - 2 * best[-1])) + SLACK * (1 + self.top)**0.5
        return best_ids, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def top_products(vectors: DataFrame, queries: DataFrame, *, k: int = 20, tree_rows: int = 1 << 14, block_rows: int = 1 << 11) -> DataFrame:
    """For each query its ``k`` rows of ``vectors`` with the largest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers without nulls. Ties go to the smaller
    ``vec_id``, a row never answers itself, and only vectors of the same length are compared. Each tree holds about
    ``tree_rows`` vectors and is stored once; every block of queries is searched in every tree.
    """
    def build(key: tuple, table: pa.Table) -> pa.Table:
        tree = MTree(table["vec_id"].to_numpy(), _matrix(table["vector"]))
        return pa.table({"size": [key[0].as_py()], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        block = pickle.dumps((table["vec_id"].to_numpy(), _matrix(table["vector"])))
        return pa.table({"size": [key[0].as_py()], "block": [key[1].as_py()], "queries": pa.array([block], pa.binary())})

    size, spread = F.size("vector").cast("long").alias("size"), lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("part")
    vectors, queries = vectors.where(F.size("vector") > 0), queries.where(F.size("vector") > 0)
    trees, blocks = (-(-table.count() // rows) or 1 for table, rows in ((vectors, tree_rows), (queries, block_rows)))
    forest = materialize(vectors.groupBy(size, spread(trees)).applyInArrow(build, "size long, tree binary"), "metric_trees")
    asked = queries.groupBy(size, spread(blocks)).applyInArrow(gather, "size long, block long, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column(0), batch.column(1), strict=True):
                tree, (ids, points) = pickle.loads(tree.as_py()), pickle.loads(block.as_py())
                for at in range(0, len(ids), 256):
                    found = [tree.search(i, p, k) for i, p in zip(ids[at : at + 256].tolist(), points[at : at + 256], strict=True)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids[at : at + 256], [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    met = forest.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(asked, ["size", "block"])
    found = met.repartition(F.xxhash64("tree", "block")).select("tree", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
