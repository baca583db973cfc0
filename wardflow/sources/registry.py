"""Registries: the variable registry and category-to-label maps.

Registries are small user-maintained tables (one row per variable label or
per category label).  They are validated when read, and the category maps,
kept as JSON objects ``category -> [labels]``, are inverted into one row per
label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from wardflow.operators.audit import reject_rows


def load_registry(variable_map: DataFrame) -> DataFrame:
    """Per-label registry rows with types and bounds; derived variables once each.

    Raises :class:`AuditError` if a non-numeric variable aggregates by
    anything other than its last value.
    """
    reject_rows(variable_map.where((F.col("is_numeric") == 0) & (F.col("agg_method") != "last")).select(
        "blended", "agg_method"), "non-numeric variables that don't aggregate by 'last'")
    rows = variable_map.select(
        F.col("blended").alias("variable"),
        F.col("source_label").alias("label"),
        F.col("agg_method").alias("agg"),
        (F.col("is_numeric") == 1).alias("numeric"),
        F.col("user_min").cast("double").alias("lo"),
        F.col("user_max").cast("double").alias("hi"),
        F.col("concept_id").cast("long"),
        F.col("unit_concept_id").cast("long"),
    )
    labelled = rows.where(F.col("label").isNotNull())
    derived = rows.where(F.col("label").isNull()).dropDuplicates(["variable"])
    return labelled.unionByName(derived)


def invert_category_json(docs: DataFrame, text_col: str = "value", kind_col: str = "kind") -> DataFrame:
    """Turn ``category -> [labels]`` JSON documents into ``(kind, label, category)``.

    A label listed under several categories takes the category of its last
    occurrence in document order.  Labels are kept exactly (case and spaces).
    """
    parsed = docs.select(kind_col, F.from_json(F.col(text_col), MapType(StringType(), ArrayType(StringType())))
                         .alias("m"))
    entries = parsed.select(kind_col, F.posexplode("m").alias("cat_pos", "category", "labels"))
    labels = entries.select(kind_col, "cat_pos", "category", F.posexplode("labels").alias("label_pos", "label"))
    return labels.groupBy(F.col(kind_col).alias("kind"), "label").agg(
        F.max_by("category", F.struct("cat_pos", "label_pos")).alias("category"))


def load_category_map(spark: SparkSession, folder: str) -> DataFrame:
    """Read category maps from ``folder`` and invert them.

    The kind of each map is its ``kind=<kind>`` partition folder or, for
    plain files, the file name without ``.json``.
    """
    raw = spark.read.option("wholetext", True).text(folder)
    if "kind" in raw.columns:
        docs = raw.select("value", F.col("kind").cast("string"))
    else:
        docs = raw.select("value", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1).alias("kind"))
    return invert_category_json(docs.where(F.length(F.trim("value")) > 0))


def load_concept_map(spark: SparkSession, path: str, source: str, concept_key: str = "blended") -> DataFrame:
    """Labels of one source mapped to shared names and concepts, from a concept-map JSON file.

    The file is one object ``name -> {concept_key: concept id, <source>: [labels]}``.
    Returns ``(source, label, name, concept_id)``, one row per label: a label
    listed under several names takes the last one in file order.  A name
    without labels for ``source`` gives no row.
    """
    fields = MapType(StringType(), MapType(StringType(), StringType()))
    raw = spark.read.option("wholetext", True).text(path)
    entries = raw.select(F.posexplode(F.from_json("value", fields)).alias("pos", "name", "f"))
    named = entries.select("pos", "name", F.col("f")[concept_key].cast("long").alias("concept_id"),
                           F.from_json(F.col("f")[source], ArrayType(StringType())).alias("labels"))
    labels = named.select("pos", "name", "concept_id", F.posexplode("labels").alias("label_pos", "label"))
    best = labels.groupBy("label").agg(
        F.max_by(F.struct("name", "concept_id"), F.struct("pos", "label_pos")).alias("b"))
    return best.select(F.lit(source).alias("source"), "label", "b.name", "b.concept_id")


def concept_ids(spark: SparkSession, path: str, concept_key: str = "blended") -> DataFrame:
    """``(name, concept_id)`` of every entry of a concept-map JSON file."""
    fields = MapType(StringType(), MapType(StringType(), StringType()))
    raw = spark.read.option("wholetext", True).text(path)
    entries = raw.select(F.explode(F.from_json("value", fields)).alias("name", "f"))
    return entries.select("name", F.col("f")[concept_key].cast("long").alias("concept_id"))
