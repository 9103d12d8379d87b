"""Readers for the stored input tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roofline.schemas import INPUTS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema.

    The schema is fixed up front so a scan never samples files to infer one,
    and Catalyst can push filters and column pruning straight into the scan.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy handles to every input table of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
