"""Delete repeated passages with a suffix array over line ids.

Every text is a sequence of line ids. Prefix doubling sorts all positions by the lines
that follow: once the first 2**k lines are ranked, a pair of ranks orders twice as many.
Positions whose following lines occur nowhere else drop out, so each round works on
less. The sort stops as soon as it reaches the shortest run worth deleting: positions
that agree that far form one interval of the suffix array whose common prefix is long
enough. A longer run is covered by the shortest stretches that start at its lines and
those that end at them, so these are looked up for every line. All copies but the first
of each run are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.llm.words import raw_texts
from roofline.session import materialize


def positions(docs: DataFrame, min_words: int, doc_id: str, text: str) -> DataFrame:
    """A row per line with a word: its text's key, doc_id, place (at) among such lines, raw line number, line id, reach and most.

    reach is how many lines from here on hold ``min_words`` words, 0 if the text ends before.
    Stretches of reach to most lines from here on are the shortest for their first or last line.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            owners, numbers, places, ids, reaches, mosts = [], [], [], [], [], []
            for k, raw in enumerate(raw_texts(batch.column(2))):
                if not raw:
                    continue
                lines = raw.split(b"\n")
                words = np.array([len(line.split()) for line in lines])
                kept = np.flatnonzero(words)
                before = np.concatenate([[0], np.cumsum(words[kept])])
                stop = np.searchsorted(before, before[:-1] + min_words)
                numbers.append(kept)
                places.append(np.arange(len(kept)))
                reaches.append(np.where(stop < len(before), stop - np.arange(len(kept)), 0))
                # a last line belongs to the latest start that still has enough words before it
                longer = np.maximum(np.append(stop[1:], len(before)) - 1 - stop, 0)
                mosts.append(reaches[-1] + longer[: len(kept)])
                ids += [xxhash.xxh64_intdigest(lines[n]) for n in kept.tolist()]
                owners.append(np.full(len(kept), k))
            owner = np.concatenate([*owners, np.zeros(0, int)]).astype(int)
            flat = lambda arrays: pa.array(np.concatenate([*arrays, np.zeros(0, int)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[owner], pa.int64()),
                    batch.column(1).take(pa.array(owner)),
                    flat(places),
                    flat(numbers),
                    pa.array(np.array(ids, np.uint64).view(np.int64)),
                    flat(reaches),
                    flat(mosts),
                ],
                ["doc", "doc_id", "at", "line", "rank", "reach", "most"],
            )

    rows = docs.select(text_key(doc_id, text).alias("doc"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc long, doc_id {kind}, at int, line int, rank long, reach int, most int")


def text_key(doc_id: str, text: str) -> Column:
    """Tells texts apart also where ids are missing or repeated."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def ranked(pairs: DataFrame) -> DataFrame:
    """``pairs`` (doc, at, first, second) with the rank of each pair that occurs twice or more, in the pairs' order.

    Only distinct pairs are sorted, and a pair's rank is its place in the sorted
    partitions, so no task and no group has to hold all rows of a frequent pair.
    """
    repeated = pairs.groupBy("first", "second").count().where("count > 1").select("first", "second")
    order = repeated.repartitionByRange("first", "second").sortWithinPartitions("first", "second")
    order = materialize(order.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return pairs.join(order, ["first", "second"]).select("doc", "at", "rank")


def later_copies(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, start, stop): raw line numbers of every repeated run's later copies, by the text's key."""
    every = materialize(positions(docs, min_words, doc_id, text), "lines")
    # stored before it is joined: only then does Spark split a line that very many texts hold
    again = materialize(every.groupBy("rank").count().where("count > 1").select("rank"), "repeated-lines")
    shared = materialize(every.join(again, "rank", "left_semi").dropDuplicates(["doc", "at"]), "shared-lines")
    stretches = shared.where("reach > 0").withColumn("reach", F.explode(F.sequence("reach", "most"))).drop("rank", "most")
    longest = shared.agg(F.max("most")).first()[0] or 0
    known, length, runs = shared.select("doc", "at", "rank"), 1, None
    while length <= longest:
        # a run of `reach` lines is two overlapping stretches of `length` lines, both ranked by now
        ends = known.select("doc", F.col("at").alias("next"), F.col("rank").alias("second"))
        due = stretches.where(F.col("reach").between(length, 2 * length - 1)).join(known, ["doc", "at"])
        whole = due.withColumn("next", F.col("at") + F.col("reach") - length).join(ends, ["doc", "next"])
        found = whole.select(
            F.lit(length).alias("length"), F.col("rank").alias("first"), "second", "reach", "doc_id", "doc", "at", "line"
        )
        runs = found if runs is None else runs.unionByName(found)
        if 2 * length <= longest:
            pairs = known.withColumn("next", F.col("at") + length).join(ends, ["doc", "next"])
            known = materialize(ranked(pairs.select("doc", "at", F.col("rank").alias("first"), "second")), "line-runs")
        length *= 2
    if runs is None:
        return shared.select("doc", F.col("line").alias("start"), F.col("line").alias("stop"))
    runs = materialize(runs, "runs")
    interval = ["length", "first", "second", "reach"]
    place = F.struct("doc_id", "doc", "at")
    earliest = runs.groupBy(interval).agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    copies = runs.join(materialize(earliest.drop("n"), "first-runs"), interval).where(place != F.col("earliest"))
    last = every.select("doc", F.col("at").alias("end"), F.col("line").alias("stop")).dropDuplicates(["doc", "end"])
    ended = copies.withColumn("end", F.col("at") + F.col("reach") - 1).join(last, ["doc", "end"])
    return ended.select("doc", F.col("line").alias("start"), "stop")


def without_repeats(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of their text, and the number of lines cut in ``lines_cut``.

    A run counts if its lines hold ``min_words`` words or more and stand in the same
    order elsewhere, in another text or the same one; blank lines between them do not
    matter and go with the run. The copy in the text with the smallest doc_id stays, so
    every line keeps its first occurrence. A text may end up empty. Missing and empty
    texts stay as they are. Rows that repeat both id and text are one text and keep the
    same lines. All other columns are kept, whatever their names; a column named
    lines_cut is replaced.
    """
    cuts = later_copies(docs, min_words, doc_id, text).groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    rows = docs.select(F.struct("*").alias("row"), text_key(doc_id, text).alias("doc"))
    merged = F.aggregate(
        F.array_sort("cuts"),
        F.array().cast("array<struct<start: int, stop: int>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["start"] <= F.element_at(done, -1)["stop"] + 1),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["stop"], x["stop"]).alias("stop"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    joined = rows.join(cuts.select("doc", merged.alias("cuts")), "doc", "left")
    lines = F.split(F.col("row")[text], "\n")
    kept = F.filter(lines, lambda line, k: ~F.exists("cuts", lambda c: k.between(c["start"], c["stop"])))
    cut = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["stop"] - c["start"] + 1)
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "lines_cut")]
    return joined.select(
        *columns,
        F.when(F.col("cuts").isNull(), F.col("row")[text]).otherwise(F.array_join(kept, "\n")).alias(text),
        F.coalesce(cut, F.lit(0)).alias("lines_cut"),
    )
