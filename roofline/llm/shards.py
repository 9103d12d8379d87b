"""Run every query against every shard of a table, one shard at a time in a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.session import materialize

QUERIES_IN_A_TASK = 100_000


def usable(vector: Column) -> Column:
    """Whether a vector has components and none is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def aligned(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` (vec_id, vector, ...) with one row per vec_id and equally long vectors, and their number.

    Of rows that share a vec_id the greatest one counts. Shorter vectors end in zeros.
    """
    rest = [c for c in rows.columns if c != "vec_id"]
    rows = materialize(rows.groupBy("vec_id").agg(F.max(F.struct(*rest)).alias("row")).select("vec_id", "row.*"), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if size.least != size.most:
        zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(size.most) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", zeros))
    return rows, size.n


def matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def against_shards(
    held: DataFrame, queries: DataFrame, shards: int, order: list[str], answer: Callable[[pa.Table], Callable], schema: str
) -> DataFrame:
    """What ``answer`` gives for all rows of ``queries`` on each shard of ``held`` (which has a column shard).

    A task reads a shard's rows first and hands them to ``answer``; the function that this
    returns then gets queries in batches, sorted by ``order``. So memory is bounded by a
    shard's size. Further copies of the shards take over when queries are many, so that a
    task's time, and what a lost executor costs, are bounded too. Columns are matched by name.
    """
    slices = -(-queries.count() // QUERIES_IN_A_TASK) or 1
    everywhere = queries.withColumns(
        {"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "slice": F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"), "asks": F.lit(True)}
    )
    copied = held.withColumns({"slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1))), "asks": F.lit(False)})
    rows = copied.unionByName(everywhere, allowMissingColumns=True)
    dealt = rows.repartition(shards * slices, "shard", "slice").sortWithinPartitions("shard", "slice", "asks", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, ask = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "slice", "asks")])
            cuts = [0, *np.flatnonzero((np.diff(keys) != 0).any(0)) + 1, len(batch)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                part, (*now, asks) = batch.slice(start, stop - start), keys[:, start]
                if now != place:
                    place, parts, ask = now, [], None
                if not asks:
                    parts.append(part)
                elif parts or ask:
                    if not ask:
                        ask, parts = answer(pa.Table.from_batches(parts)), []
                    yield from ask(part)

    return dealt.mapInArrow(run, schema)
