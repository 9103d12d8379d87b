"""The corpus operators applied to the tables of a data folder, one function per job.

Each job reads whole tables and returns one row per document, page or message.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.llm.decontaminate import contamination
from roofline.llm.language import fit, identify
from roofline.llm.licenses import licences
from roofline.llm.lines import without_repeats
from roofline.llm.neighbours import nearest, searchable
from roofline.llm.pieces import encoded
from roofline.llm.quality import judged
from roofline.llm.simhash import near_duplicates
from roofline.llm.toxicity import fit as fit_toxicity
from roofline.llm.toxicity import toxicity
from roofline.llm.warc import archive_pages, read_archive, resolve_revisits
from roofline.session import checkpoint_dir
from roofline.sources.tables import table_path


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint (hex) and the group of near duplicates it belongs to."""
    found = near_duplicates(stored(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences(stored(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and a digest of the items found."""
    found = contamination(stored(spark, folder, "documents"), stored(spark, folder, "benchmark"), size=10)
    names = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    held_out marks the documents that the model never saw, for measuring its accuracy.
    """
    docs = stored(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    )
    found = identify(F.col("text"), fit(docs.where("NOT held_out"))).alias("found")
    return docs.select("doc_id", "held_out", found).select("doc_id", "held_out", "found.*")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again.

    ``model`` is the model file; by default piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return encoded(stored(spark, folder, "documents"), model or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that show junk text, and whether each document is kept."""
    found = judged(stored(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc.doc_id", *counts, "base_failed", "kept", "quality", "votes")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How probably each document is toxic, learned from three quarters of the labels.

    held_out marks the documents whose labels the model never saw.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = stored(spark, folder, "documents")
    model = fit_toxicity(docs, stored(spark, folder, "labels").where(~held_out))
    return toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
        "passages",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that an earlier document holds."""
    return without_repeats(stored(spark, folder, "documents"), min_words=50).select("doc_id", "text", "lines_cut")


def archived_pages(spark: SparkSession, folder: str, captured: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Every stored page after archiving: its record, or the record that its equal payload refers to.

    Writes the pages as WARC files, then a second archive with each payload once, and
    reads that back. Both stay in the shared checkpoint folder.
    """
    archives = os.path.join(checkpoint_dir(spark), "archives", uuid.uuid4().hex)
    captures, resolved = os.path.join(archives, "captures"), os.path.join(archives, "resolved")
    archive_pages(stored(spark, folder, "pages"), captures, captured)
    resolve_revisits(spark, captures, resolved)
    records = read_archive(spark, resolved, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows, by inner product, of every twentieth vector among all others."""
    return nearest(searchable(stored(spark, folder, "embeddings")), 20, F.col("vec_id") % 20 == 0)
