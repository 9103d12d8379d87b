"""Clean a text corpus and turn it into token ids, stage by stage.

Every stage takes the documents that the one before kept, and its result is written as
Parquet and read again, so a lost executor repeats at most one stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.llm.decontaminate import drop_contaminated
from roofline.llm.jobs import default_model, stored
from roofline.llm.lines import without_repeats
from roofline.llm.pieces import encoded
from roofline.llm.quality import keep_good
from roofline.llm.simhash import one_per_group
from roofline.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules take for junk."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents of which nothing is left."""
    cut = without_repeats(docs, min_words=50)
    left = cut.where("lines_cut = 0 OR length(trim(text)) > 0")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles are at most two bits apart."""
    return one_per_group(docs, shingle=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return drop_contaminated(docs, stored(spark, sf_dir, "benchmark"), size=10)


def sentencepiece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's ids, checked by decoding them."""
    return encoded(docs, default_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_ids", sentencepiece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
