"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical navigable
small-world graph, stored as one row of flat arrays, so that an index is an ordinary table
which many searches can share. A search asks every shard and merges what they find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofline.llm import graph
from roofline.llm.shards import against_shards, aligned, matrix, usable
from roofline.session import materialize

SHARD_ROWS = 16_384
INDEX = "shard int, ids array<long>, vectors array<float>, sizes array<int>, links array<int>"


def searchable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows that can be searched: no null, zero or non-finite vectors."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
    return rows.where("vec_id IS NOT NULL").where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard of ``vectors`` (vec_id, vector): ids, vectors and the layers' neighbours as flat arrays.

    ``sizes`` are the nodes per layer, smallest first; ``links`` are the layers' neighbour
    matrices, one behind the other. An empty table gives no shards.
    """

    def built(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        mixed = np.random.default_rng(len(ids)).permutation(len(ids))
        held = matrix(rows["vector"].combine_chunks())[mixed]
        layers = graph.build(level(held))
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "ids": pa.array([ids[mixed]]),
                "vectors": pa.array([held.ravel()]),
                "sizes": pa.array([[len(x) for x in layers]], pa.list_(pa.int32())),
                "links": pa.array([np.concatenate(layers).ravel()]),
            }
        )

    deal = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    return vectors.withColumn("shard", deal).groupBy("shard").applyInArrow(built, INDEX)


def level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that makes all equally long.

    Their order by inner product with a query that has 0 there is unchanged, and nearness
    among them becomes an angle, which the graph needs.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def search(index: DataFrame, shards: int, queries: DataFrame, k: int, effort: int = 150) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` vectors in the ``shards`` rows of ``index`` found nearest to each of ``queries`` (vec_id, vector).

    ``effort`` is how many near nodes a search keeps in each shard; more find more.
    Scores are inner products in double precision. A query's own row counts like any other.
    """
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector")

    def answer(shard: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        ids = shard["ids"][0].values.to_numpy()
        held = shard["vectors"][0].values.to_numpy().reshape(len(ids), -1)
        sizes = shard["sizes"][0].as_py()
        layers = np.split(shard["links"][0].values.to_numpy().reshape(sum(sizes), -1), np.cumsum(sizes)[:-1])
        levelled = level(held)

        def ask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(batch), graph.BATCH):
                part = batch.slice(start, graph.BATCH)
                wanted = matrix(part["vector"])
                near, _ = graph.search(levelled, layers, np.column_stack([wanted, np.zeros(len(wanted), np.float32)]), max(effort, k))
                score = np.einsum("ijk,ik->ij", held[near].astype(float), wanted.astype(float))
                score[near < 0] = -np.inf
                best = np.lexsort((ids[near], -score))[:, :k]
                score, near = np.take_along_axis(score, best, 1), np.take_along_axis(near, best, 1)
                row, place = np.nonzero(np.isfinite(score))
                found = [part["query_id"].to_numpy()[row], ids[near[row, place]], score[row, place]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

        return ask

    found = against_shards(index, asked, shards, ["query_id"], answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def nearest(vectors: DataFrame, k: int, asks: Column, shard_rows: int = SHARD_ROWS, effort: int = 150) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``asks`` holds the ``k`` nearest other rows, nearest first.

    ``vectors`` has vec_id and vector, as ``searchable`` gives them; ``asks`` is a condition
    on vec_id. Ties go to the smaller vec_id; fewer than ``k`` other rows are all returned.
    Of rows that share a vec_id the one with the greatest vector counts; shorter vectors
    end in zeros. An empty table gives an empty result.

    Equal vectors take part in the graph once, as copies would only link to each other. Of
    each vector's copies the ``k + 1`` with the smallest ids can be among the nearest.
    """
    rows, _ = aligned(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    ranked = rows.select("*", F.row_number().over(same).alias("copy"), F.min("vec_id").over(same).alias("first"))
    copies = materialize(ranked.where(F.col("copy") <= k + 1), "copies")
    once = copies.where("copy = 1").select("vec_id", "vector")
    shards = -(-once.count() // shard_rows) or 1
    found = search(materialize(build_index(once, shards), "graph"), shards, rows.where(asks), k + 1, effort)
    more = copies.where("copy > 1").select(F.col("first").alias("vec_id"), F.col("vec_id").alias("other"))
    every = found.unionByName(found.join(more, "vec_id").select("query_id", F.col("other").alias("vec_id"), "score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = every.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best))
    return ranks.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
