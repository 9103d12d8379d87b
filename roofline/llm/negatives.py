"""Hard negatives: for each anchor and each of its best matches, the most similar rows of other labels.

Anchors are clustered by direction. For each cluster the candidates are sorted once by
the largest inner product that any member can have with them, which follows from the
angle to the cluster's centre and the cluster's widest angle. Every member walks the
shared list until the next bound shows that nothing better can follow, so results
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofline.llm.shards import against_shards, aligned, matrix, usable
from roofline.session import materialize

SHARD_ROWS = 16_384
SAMPLE = 10_000  # anchors from which the cluster centres are learned
CLUSTERS = 128
BLOCK = 1024  # candidates that a walk takes at once
SLACK = 1e-6  # radians added to a cluster's width against rounding


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def centres(sample: np.ndarray, most: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Up to ``most`` directions in the middle of the sample's clusters."""
    sample = directions(sample)
    middle = sample[np.linspace(0, len(sample) - 1, min(most, -(-len(sample) // 4))).astype(int)]
    for _ in range(rounds):
        own = np.argmax(sample @ middle.T, 1)
        sums = np.zeros_like(middle)
        np.add.at(sums, own, sample)
        middle = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, directions(sums), middle)
    return middle


class Shard:
    """Candidates of one shard and, for one cluster at a time, their shared list."""

    def __init__(self, rows: pa.Table, middle: np.ndarray, width: dict[int, float]):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"].combine_chunks(), float)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.middle, self.width, self.cluster = middle, width, None

    def turn_to(self, cluster: int) -> None:
        if cluster != self.cluster:
            angle = np.arccos(np.clip(directions(self.vectors) @ self.middle[cluster], -1, 1))
            bound = self.lengths * np.cos(np.maximum(angle - self.width[cluster] - SLACK, 0))
            self.order = np.argsort(-bound)
            self.bound, self.cluster = bound[self.order], cluster

    def walk(self, anchors: np.ndarray, labels: np.ndarray, own: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple:
        """(line, id, score) of each line's ``k`` best candidates, in order, with ``low`` <= 100 * score <= ``high``.

        Each line has an anchor, its label and its id; ``same`` says whether candidates must have that label or another.
        """
        reach = np.linalg.norm(anchors, axis=1)
        line, found, score = np.empty(0, int), np.empty(0, np.int64), np.empty(0)
        least, walking = low / 100, np.arange(len(anchors))
        for start in range(0, len(self.order), BLOCK):
            walking = walking[reach[walking] * self.bound[start] * (1 + 1e-9) >= least[walking]]
            if not len(walking):
                break
            block = self.order[start : start + BLOCK]
            near = anchors[walking] @ self.vectors[block].T
            fits = (self.labels[block] == labels[walking, None]) == same
            fits &= (self.ids[block] != own[walking, None]) & (near >= least[walking, None])
            fits &= (100 * near >= low[walking, None]) & (100 * near <= high[walking, None])
            row, place = np.nonzero(fits)
            line = np.concatenate([line, walking[row]])
            found = np.concatenate([found, self.ids[block[place]]])
            score = np.concatenate([score, near[row, place]])
            order = np.lexsort((found, -score, line))
            line, found, score = line[order], found[order], score[order]
            lines, first, count = np.unique(line, return_index=True, return_counts=True)
            full = count >= k
            least[lines[full]] = np.maximum(least[lines[full]], score[first[full] + k - 1])
            kept = np.arange(len(line)) - np.repeat(first, count) < k
            line, found, score = line[kept], found[kept], score[kept]
        return line, found, score


def minable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, vector, label) of the rows that can take part: nothing null, only finite components."""
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("long").alias("label")
    )
    return rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable(F.col("vector")))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) per anchor and positive.

    ``vectors`` has vec_id, vector and label, as ``minable`` gives them; anchors are the rows
    where the condition ``anchors`` on vec_id holds. A score is the inner product with the
    anchor. Positives are the anchor's best ``positives`` other rows of its label (all, if
    fewer), negatives the best ``negatives`` rows of other labels whose score is ``least`` to
    ``most`` percent of the positive's. Ties go to the smaller vec_id. An anchor without
    positives, or a positive without negatives, gives no row. Scores of whole numbers are
    exact below 2**53.

    Of rows that share a vec_id the greatest counts; shorter vectors end in zeros.
    """
    rows, n = aligned(vectors)
    shards = -(-n // shard_rows) or 1
    asked = rows.where(anchors)
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not len(sample):
        middle = np.zeros((1, 1))
    else:
        middle = centres(matrix(sample["vector"].combine_chunks(), float))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = directions(matrix(batch["vector"], float)) @ middle.T
            angle = np.arccos(np.clip(close.max(1), -1, 1))
            yield batch.append_column("cluster", pa.array(close.argmax(1))).append_column("angle", pa.array(angle))

    asked = asked.mapInArrow(place, "vec_id long, vector array<double>, label long, cluster long, angle double")
    width = {r.cluster: r.width for r in asked.groupBy("cluster").agg(F.max("angle").alias("width")).collect()}
    asked = asked.select(F.col("vec_id").alias("anchor_id"), "vector", "label", "cluster")
    held = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def clusters(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        cluster = batch["cluster"].to_numpy()
        cuts = [0, *np.flatnonzero(np.diff(cluster)) + 1, len(batch)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            for at in range(start, stop, BLOCK):
                yield cluster[start], batch.slice(at, min(stop - at, BLOCK))

    def best_positives(rows: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        shard = Shard(rows, middle, width)

        def ask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for cluster, part in clusters(batch):
                shard.turn_to(cluster)
                ids, any_score = part["anchor_id"].to_numpy(), np.full(len(part), np.inf)
                line, found, score = shard.walk(matrix(part["vector"], float), part["label"].to_numpy(), ids, True, -any_score, any_score, positives)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[line], found, score)], ["anchor_id", "positive_id", "positive_score"])

        return ask

    def best_negatives(rows: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        shard = Shard(rows, middle, width)

        def ask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for cluster, part in clusters(batch):
                shard.turn_to(cluster)
                owner = pa.compute.list_parent_indices(part["positives"]).to_numpy()
                pairs = part["positives"].flatten()
                positive, against = pairs.field("positive_id").to_numpy(), pairs.field("positive_score").to_numpy()
                ids = part["anchor_id"].to_numpy()[owner]
                line, found, score = shard.walk(
                    matrix(part["vector"], float)[owner], part["label"].to_numpy()[owner], ids, False, least * against, most * against, negatives
                )
                columns = {"anchor_id": ids[line], "positive_id": positive[line], "positive_score": against[line], "negative_id": found, "negative_score": score}
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

        return ask

    order = ["cluster", "anchor_id"]
    found = against_shards(held, asked, shards, order, best_positives, "anchor_id long, positive_id long, positive_score double")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    pairs = first.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = against_shards(
        held, materialize(asked.join(pairs, "anchor_id"), "positives"), shards, order, best_negatives,
        "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
