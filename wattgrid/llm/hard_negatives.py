"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

Scores are inner products. To find the highest ones within a window without scoring
every row, rows are kept in cover trees. Each vector gets one more component, which
makes all of them equally long; the nearest vectors are then those with the highest
inner products. A node covers its rows within a radius around one of them, which
shrinks from level to level and bounds the scores below the node. A search goes down
the most promising nodes first, skips nodes outside of its windows, and scores the
rows of the leaves that remain exactly. Rows are dealt to trees by id; queries go to
every tree in blocks, and the best rows of all trees are ranked once more.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.common import staged

SHRINK = 0.9  # a level's covering radius as a share of the one above
LEAF_ROWS = 1_024
TREES = 16
ROWS_PER_TREE = 100_000  # on average; more rows get more trees
QUERIES_PER_BLOCK = 4_096
QUERIES_AT_ONCE = 256
SLACK = 1e-9  # relative; bounds are widened by more than their rounding errors


@dataclass
class CoverTree:
    """Rows in the order of the leaves; per node: its centre, covering radius, children and range of rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tall: np.ndarray  # the component that makes a row as long as the longest
    centre: np.ndarray
    radius: np.ndarray
    children: np.ndarray  # first and end; an empty range marks a leaf
    rows: np.ndarray

    @classmethod
    def grown(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = np.square(vectors).sum(axis=1)
        tall = np.sqrt(squares.max() - squares)
        points = np.column_stack([vectors, tall])
        away = lambda centre, rows: np.sqrt(np.square(points[rows] - points[centre]).sum(axis=1))

        centres, radii, children, members = [0], [], [], [np.arange(len(ids))]
        order, ranges = [], []
        leaves = []
        for node, own in enumerate(members):  # members grows while nodes are split
            far = away(centres[node], own)
            radii.append(far.max())
            if len(own) <= LEAF_ROWS or not radii[-1]:
                children.append((0, 0))
                leaves.append(node)
                continue
            first, centre, limit = len(members), centres[node], SHRINK * radii[-1]
            while len(own):
                near = far <= limit
                centres.append(centre)
                members.append(own[near])
                own = own[~near]
                if len(own):
                    centre = own[0]
                    far = away(centre, own)
            children.append((first, len(members)))
        at = 0
        ranges = np.zeros((len(members), 2), np.int64)
        for node in leaves:
            order.append(members[node])
            ranges[node] = at, at + len(members[node])
            at += len(members[node])
        order, centres = np.concatenate(order), np.array(centres)
        return cls(ids[order], labels[order], vectors[order], tall[order], points[centres], np.array(radii), np.array(children), ranges)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each query (a row) can have with the rows below each node."""
        level = np.square(queries).sum(axis=1)[:, None] + np.square(self.centre[0]).sum()
        apart = np.sqrt(np.maximum(level - 2 * queries @ self.centre[:, :-1].T, 0))
        low, high = level - np.square(apart + self.radius), level - np.square(np.maximum(apart - self.radius, 0))
        return low / 2 - SLACK * level, high / 2 + SLACK * level

    def best(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, windows: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
        """The ``k`` best rows of each query and window: number of the query, of the window, id, score.

        ``windows`` has the lowest and highest score by query and window. Queries go down the
        tree together, the node with the highest bound first; each leaf is scored for
        those queries that may still find something there. Equal scores go by the smaller id.
        """
        low, high = self.bounds(queries)
        least, most = windows[..., 0].copy(), windows[..., 1]  # least rises to the lowest of k scores found
        place, found, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        heap = [(-high[:, 0].max(), 0)]
        while heap:
            top, node = heapq.heappop(heap)
            if -top < least.min():
                break
            open_ = np.flatnonzero(((high[:, node, None] >= least) & (low[:, node, None] <= most)).any(axis=1))
            first, end = self.children[node]
            if not len(open_):
                continue
            if first < end:
                for child, bound in enumerate(high[open_, first:end].max(axis=0), first):
                    heapq.heappush(heap, (-bound, child))
                continue
            part = slice(*self.rows[node])
            values = queries[open_] @ self.vectors[part].T
            q, row = np.nonzero(values >= least[open_].min(axis=1)[:, None])
            own, value = open_[q], values[q, row]
            take = ((self.labels[part][row] == labels[own]) == same_label) & (self.ids[part][row] != ids[own])
            own, value, row = own[take], value[take], row[take]
            hit, w = np.nonzero((value[:, None] >= least[own]) & (value[:, None] <= most[own]))
            if not len(hit):
                continue
            place, found, scores = (np.append(old, new) for old, new in (
                (place, own[hit] * windows.shape[1] + w), (found, self.ids[part][row[hit]]), (scores, value[hit])))
            order = np.lexsort((found, -scores, place))
            first = np.flatnonzero(np.diff(place[order], prepend=-1))
            rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
            order, last = order[rank < k], order[rank == k - 1]
            least.ravel()[place[last]] = scores[last]
            place, found, scores = place[order], found[order], scores[order]
        return *np.divmod(place, windows.shape[1]), found, scores


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label, and a vector whose components are all finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))


def cover_trees(rows: DataFrame, trees: int | None = None) -> DataFrame:
    """Trees over all ``rows`` (id, label, vector): columns ``shard`` and ``tree``, written to shared storage."""
    trees = trees or max(TREES, -(-rows.count() // ROWS_PER_TREE))

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree.grown(part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), np.array(part["vector"].tolist(), dtype=float))
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})

    dealt = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("shard"))
    return staged(dealt.groupBy("shard").applyInPandas(grow, "shard int, tree binary"), "hard-negatives")


FOUND = "query long, window int, id long, score double"


def searched(trees: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every query and window: ``query, window, id, score, rank`` (from 1).

    ``queries`` has ``id``, ``label``, ``vector`` and ``windows``, an array of (low, high)
    scores, both included. Rows have the query's label or another one, as ``same_label``
    says; a query never finds itself.
    """
    blocks, last = -(-queries.count() // QUERIES_PER_BLOCK), trees.agg(F.max("shard")).first()[0]
    if not blocks or last is None:
        return queries.sparkSession.createDataFrame([], FOUND + ", rank int")
    asked = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    grown = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(keys: tuple, asked: pd.DataFrame, grown: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": np.empty(0, np.int64), "window": np.empty(0, np.int64), "id": np.empty(0, np.int64), "score": np.empty(0)})]
        tree = pickle.loads(grown["tree"].iloc[0]) if len(asked) and len(grown) else None
        for at in range(0, len(asked) if tree else 0, QUERIES_AT_ONCE):
            part = asked.iloc[at:at + QUERIES_AT_ONCE]
            windows = np.full((len(part), part["windows"].map(len).max(), 2), np.inf)  # nothing reaches an infinite score
            for i, own in enumerate(part["windows"]):
                windows[i, :len(own)] = [(w["low"], w["high"]) for w in own]
            ids = part["id"].to_numpy(np.int64)
            query, window, found, scores = tree.best(ids, part["label"].to_numpy(np.int64), np.array(part["vector"].tolist(), dtype=float), windows, k, same_label)
            out.append(pd.DataFrame({"query": ids[query], "window": window, "id": found, "score": scores}))
        return pd.concat(out)

    found = asked.groupBy("shard", "block").cogroup(grown.groupBy("shard", "block")).applyInPandas(search, FOUND)
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   trees: int | None = None) -> DataFrame:
    """For every anchor and positive, the best negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors``, some of the rows, have ``id`` (unique), ``label`` and ``vector``
    (all equally long). An anchor's positives are the ``positives`` best other rows of its
    label; their negatives are rows of other labels that score between the two ``percent`` of
    the positive's score. Fewer come back where there are fewer. Rows without a usable
    label or vector take no part; equal scores go by the smaller id.
    """
    rows, anchors = usable(rows), usable(anchors)
    grown = cover_trees(rows, trees)
    every = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = searched(grown, anchors.withColumn("windows", every), positives, same_label=True)
    best = staged(best.select("query", "id", "score", "rank"), "hard-negatives")
    window = F.struct((F.col("score") * percent[0] / 100).alias("low"), (F.col("score") * percent[1] / 100).alias("high"))
    windows = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", window.alias("w")))).alias("ranked"))
    asked = anchors.join(windows.select(F.col("query").alias("id"), F.col("ranked.w").alias("windows")), "id")
    found = searched(grown, asked, negatives, same_label=False)
    positive = best.select("query", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
