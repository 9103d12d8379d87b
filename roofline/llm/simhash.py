"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint summarises a text's word shingles in 64 bits; texts that share most
shingles differ in few bits. Pairs within a bit distance are found without
comparing all pairs: the fingerprint is cut into two halves, and by the pigeonhole
principle one half of a matching pair differs in few bits, so probing the small
Hamming ball around each half finds every match; complete distances are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.llm.components import components
from roofline.llm.words import raw_texts
from roofline.session import materialize

HALF = 32
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Repeated
    shingles count each time. A text of fewer words than a shingle is one shingle;
    a missing text or one without words gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(islice(words, k, None) for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, shingles))
    bytewise = np.zeros((8, 256), np.int64)
    n = 0
    while block := b"".join(islice(hashes, SHINGLES_AT_ONCE)):
        columns = np.frombuffer(block, np.uint8).reshape(-1, 8).T
        n += columns.shape[1]
        for k in range(8):
            bytewise[k] += np.bincount(columns[k], minlength=256)
    bits_of = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    return int.from_bytes(np.packbits(2 * (bytewise @ bits_of) > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a 64-bit integer."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(t, shingle) for t in raw_texts(column)], pa.int64())

    return F.arrow_udf(batches, "long")(text)


def ball(radius: int) -> list[int]:
    """Every pattern of at most ``radius`` flipped bits in half a fingerprint."""
    return [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(HALF), k)]


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the ids of ``prints`` (id, fingerprint: each fingerprint once) at most ``max_bits`` apart.

    If two fingerprints differ in at most r bits, the upper halves differ in at most
    r // 2 or the lower ones in at most r - r // 2 - 1. Of two differing halves only
    the smaller one probes, so each candidate pair comes up once per half.
    """
    halves = [
        (F.shiftrightunsigned("fingerprint", HALF), max_bits // 2),
        (F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1)), max_bits - max_bits // 2 - 1),
    ]
    held, probes = [], []
    for k, (half, radius) in enumerate(halves):
        if radius < 0:
            continue
        own = prints.select(F.lit(k).alias("half"), half.alias("key"), "id", "fingerprint")
        held.append(own)
        masks = F.explode(F.array(*[F.lit(m).cast("long") for m in ball(radius)]))
        probes.append(
            own.withColumn("mask", masks)
            .withColumn("probe", F.col("key").bitwiseXOR(F.col("mask")))
            .where("probe >= key")
            .select("half", F.col("probe").alias("key"), F.col("id").alias("b"), F.col("fingerprint").alias("other"))
        )
    table, probe = held[0], probes[0]
    for more, asked in zip(held[1:], probes[1:], strict=True):
        table, probe = table.unionByName(more), probe.unionByName(asked)
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return table.join(probe, ["half", "key"]).where((F.col("id") != F.col("b")) & (apart <= max_bits)).select(
        F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document of ``docs``.

    component_id is the smallest id reachable over links of at most ``max_bits``
    differing bits, the document itself included. Equal fingerprints are linked
    without listing their pairs: each distinct fingerprint takes part once, under its
    smallest id. Rows without a text, or without words, share fingerprint 0. Repeated
    rows are returned as often as they occur; a missing id gets component NULL unless
    another document is linked to it. Extra columns are left out.
    """
    return grouped(docs, shingle, max_bits, doc_id, text).select("doc_id", "fingerprint", F.col("component.doc_id").alias("component_id"))


def grouped(docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, component) per document; component is its group's smallest (doc_id, fingerprint).

    Different texts under one doc_id have their own fingerprints and so their own groups.
    """
    marked = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprints(F.col(text), shingle).alias("fingerprint")
        ),
        "simhash",
    )
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "fingerprint"))
    prints = materialize(least.select("fingerprint", own.alias("id")), "fingerprints")
    joined = components(near_fingerprints(prints.where("id IS NOT NULL"), max_bits))
    classes = prints.join(joined, prints["id"] == joined["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return marked.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document per group of near duplicates: the one with the smallest doc_id.

    All columns are kept as they are, whatever their names. Rows that repeat both doc_id
    and text are reduced to one; different texts under one doc_id are documents of their
    own. Rows without a doc_id cannot be matched to their group
    and stay.
    """
    first = grouped(docs, shingle, max_bits).where("doc_id = component.doc_id AND fingerprint = component.fingerprint")
    kept = first.groupBy("doc_id", "fingerprint").agg(F.min("text_hash").alias("kept_hash")).withColumnRenamed("doc_id", "kept_id")
    same = (docs["doc_id"] == kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    named = docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
