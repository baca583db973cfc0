"""Reading the source tables of one database folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns each job needs from each source table.  Selecting them right after
# the scan lets Parquet read only those columns.
SOURCE_TABLES = (
    "persons",
    "admissions",
    "stays",
    "chart_readings",
    "lab_readings",
    "drug_inputs",
    "med_orders",
    "diagnosis_codes",
    "item_dictionary",
    "variable_map",
    "code_map",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (one Parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Scan a source table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one database folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
