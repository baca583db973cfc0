"""Drug vocabulary: label-to-ingredient map, prevalence and harmonized exposures.

Observed drug labels (item labels of timed inputs, free-text order names)
are matched to ingredients when the normalized, lower-cased label contains
an alias of the ingredient as a whole word.  Aliases are the ingredient's
name and its brand names and synonyms.

Matching is a substring join.  It is blocked on tokens: a label can only
contain `` alias `` if the alias's first word is one of the label's words,
so labels are exploded into words and equi-joined with the aliases' first
words before the exact ``contains`` test.  The alias table is bounded by the
code map and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.keys import namespace_id
from wardflow.functions.text import extract_infusion_unit, normalize_drug_label
from wardflow.operators.audit import duplicate_audit
from wardflow.operators.joins import bounded_broadcast, last_by_position
from wardflow.operators.quantiles import running_count
from wardflow.plans import mimic4
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table
from wardflow.session import run_dir

SOURCE = mimic4.SOURCE
# Drug categories of the item dictionary that count for label prevalence.
PREVALENCE_CATEGORIES = ("Medications", "Antibiotics", "Fluids/Intake", "Blood Products/Colloids")


def observed_drug_labels(items: DataFrame, inputs: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ``(source, label)``: input item labels and order drug names."""
    used = items.join(inputs.select("itemid"), "itemid", "left_semi").select(
        F.lit("inputs").alias("source"), F.col("label"))
    named = orders.where(F.col("drugname").isNotNull()).select(
        F.lit("orders").alias("source"), F.col("drugname").alias("label"))
    return used.unionByName(named).distinct()


def ingredients(code_map: DataFrame) -> DataFrame:
    """Ingredient names with their concept id (0 when missing)."""
    return code_map.where(F.col("kind") == "ingredient").select(
        F.col("target").alias("ingredient"),
        F.coalesce(F.col("concept_id"), F.lit(0)).cast("long").alias("concept_id"))


def ingredient_aliases(code_map: DataFrame) -> DataFrame:
    """``(ingredient, alias)``: each name, and brands and synonyms naming it."""
    ingr = ingredients(code_map)
    names = ingr.select("ingredient", F.col("ingredient").alias("alias"))
    others = code_map.where(F.col("kind").isin("brand", "synonym")).select(
        F.col("target").alias("ingredient"), F.col("source_label").alias("alias"))
    others = others.join(ingr.select("ingredient"), "ingredient", "left_semi")
    return names.unionByName(others).distinct()


def match_aliases(labels: DataFrame, aliases: DataFrame, ingr: DataFrame) -> DataFrame:
    """One row per ``(source, label, ingredient)`` whose alias the label contains."""
    lab = labels.withColumn("__norm", normalize_drug_label(F.col("label")))
    lab = lab.withColumn("__tok", F.explode(F.array_distinct(F.split("__norm", " "))))
    al = (
        aliases.withColumn("__alias", F.lower("alias"))
        .withColumn("__tok", F.get(F.split("__alias", " "), 0))
        .withColumn("__pattern", F.concat(F.lit(" "), F.col("__alias"), F.lit(" ")))
        .join(ingr, "ingredient")
        .select("__tok", "__pattern", "ingredient", "concept_id")
    )
    pairs = lab.join(bounded_broadcast(al), "__tok").where(F.col("__norm").contains(F.col("__pattern")))
    return pairs.select("source", "label", "ingredient", "concept_id").distinct()


def drug_map(items: DataFrame, inputs: DataFrame, orders: DataFrame, code_map: DataFrame) -> DataFrame:
    """The label-to-ingredient map; fails if an ingredient name is listed twice."""
    duplicate_audit(code_map.where(F.col("kind") == "ingredient"), "source_label", raise_on_duplicates=True)
    return match_aliases(observed_drug_labels(items, inputs, orders), ingredient_aliases(code_map),
                         ingredients(code_map))


def label_prevalence(inputs: DataFrame, items: DataFrame, stays: DataFrame,
                     categories: tuple = PREVALENCE_CATEGORIES) -> DataFrame:
    """Distinct stays per drug label and their share of all stays."""
    n_stays = stays.select("stay_id").distinct().count()
    kept = items.where(F.col("category").isin(*categories)).select("itemid", "label")
    pairs = inputs.select("itemid", "stay_id").join(bounded_broadcast(kept), "itemid")
    counts = pairs.groupBy(F.col("label").alias("drugname")).agg(F.countDistinct("stay_id").alias("n"))
    return counts.where(F.col("n") > 0).select(
        "drugname", "n", (F.col("n") / F.lit(float(n_stays)) if n_stays else F.lit(None).cast("double")).alias("share"))


def rank_by_count(df: DataFrame, count_col: str = "n") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a larger ``count_col`` (ties share).

    Distinct counts are ranked with a distributed running count, then joined
    back, so no single task sees all rows.
    """
    levels = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("__k"))
    ranked = running_count(levels.withColumn("__neg", -F.col(count_col)), [], ["__neg"], "__k")
    ranked = ranked.select(F.col(count_col).alias("__n"),
                           (F.lit(1) + F.col("cum_end") - F.col("__k")).cast("int").alias("rank"))
    return df.join(ranked, df[count_col] == F.col("__n")).drop("__n")


def dominant_unit(exposures: DataFrame, drug_col: str = "original_drugname") -> DataFrame:
    """Each drug's most frequent non-NULL dose unit (ties: smallest text)."""
    counts = exposures.where(F.col("dose_unit").isNotNull()).groupBy(drug_col, "dose_unit").agg(
        F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(drug_col).agg(
        F.min_by("dose_unit", F.struct(-F.col("__n"), F.col("dose_unit"))).alias("unit"))


def with_dominant_quantity(exposures: DataFrame, drug_col: str = "original_drugname") -> DataFrame:
    """Add ``unit`` (the drug's dominant unit) and ``quantity`` (dose only in that unit)."""
    units = materialize(exposures.sparkSession, dominant_unit(exposures, drug_col).withColumnRenamed(drug_col, "__drug"), "dominant_units")
    out = exposures.join(bounded_broadcast(units), exposures[drug_col].eqNullSafe(F.col("__drug")), "left").drop("__drug")
    return out.withColumn("quantity", F.when(F.col("dose_unit") == F.col("unit"), F.col("dose")))


def harmonize_medications(inputs_ex: DataFrame, orders_ex: DataFrame, dmap: DataFrame,
                          source: str = SOURCE) -> DataFrame:
    """The common eight-column medication table, one row per matched ingredient."""
    cols = ["stay_id", "start", "dose", "dose_unit", "route", "end", "original_drugname"]
    meds = inputs_ex.select(*cols, F.lit("inputs").alias("__src")).unionByName(
        orders_ex.select(*cols, F.lit("orders").alias("__src")))
    m = dmap.select(F.col("source").alias("__src"), F.col("label").alias("original_drugname"),
                    F.col("ingredient").alias("variable"))
    out = meds.join(m, ["__src", "original_drugname"], "inner")
    return out.select(
        namespace_id(source, F.col("stay_id")).alias("patient"),
        "start", "dose", "dose_unit", "route", "end", "original_drugname", "variable",
    ).distinct()


def mapping_record(dmap: DataFrame) -> DataFrame:
    """One row per ingredient: concept and ``source -> sorted distinct labels``."""
    per_source = dmap.groupBy("ingredient", "source").agg(
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("concept_id").alias("concept_id"))
    return per_source.groupBy("ingredient").agg(
        F.max("concept_id").alias("concept_id"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("source", "labels")))).alias("labels"),
    )


def route_concepts(orders: DataFrame, code_map: DataFrame) -> DataFrame:
    """Route text to route concept; listed-unmapped routes give 0, others NULL."""
    routes = last_by_position(code_map.where(F.col("kind") == "route"), "source_label", ["concept_id"])
    routes = routes.select(F.col("source_label").alias("__r"), F.col("concept_id").alias("route_concept_id"))
    out = orders.join(bounded_broadcast(routes), orders["routeadmin"] == F.col("__r"), "left")
    return out.select("medicationid", "routeadmin", F.col("route_concept_id").cast("long"))


def mapping_coverage(dmap: DataFrame) -> DataFrame:
    """Per label source: ingredients reached and labels mapped."""
    return dmap.groupBy("source").agg(F.countDistinct("ingredient").alias("n_ingredients"),
                                      F.countDistinct("label").alias("n_labels"))


def mapping_catalog(variable_map: DataFrame, dmap: DataFrame) -> DataFrame:
    """Every source label with its canonical target and category."""
    var = variable_map.where(F.col("source_label").isNotNull()).select(
        F.lit("variable").alias("kind"), F.col("source_label").alias("label"),
        F.col("blended").alias("target"), F.col("categories").alias("category"))
    drug = dmap.select(F.lit("drug").alias("kind"), "label", F.col("ingredient").alias("target"),
                       F.col("source").alias("category"))
    return var.unionByName(drug).distinct()


# ---------------------------------------------------------------- jobs


def _t(spark, d, name):
    return read_table(spark, d, name)


def build_drug_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-to-ingredient map of the database's observed drug labels."""
    return drug_map(_t(spark, data_dir, "item_dictionary"), _t(spark, data_dir, "drug_inputs"),
                    _t(spark, data_dir, "med_orders"), _t(spark, data_dir, "code_map"))


def run_build_drug_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the label-to-ingredient map."""
    return materialize(spark, build_drug_map(spark, data_dir), "drug_map")


def build_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays per drug label of the timed inputs, over the drug categories kept."""
    return label_prevalence(_t(spark, data_dir, "drug_inputs"), _t(spark, data_dir, "item_dictionary"),
                            _t(spark, data_dir, "stays"))


def build_rank_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug labels ranked by the number of stays that received them, highest first."""
    return rank_by_count(build_label_prevalence(spark, data_dir)).select("drugname", "n", "rank")


def build_dominant_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drug's most frequent dose unit, with the dose kept only where a row uses it."""
    ex = mimic4.build_drug_inputs(spark, data_dir)
    return with_dominant_quantity(ex).select("stay_id", "start", "original_drugname", "dose_unit",
                                             "unit", "quantity")


def build_harmonized_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug inputs and medication orders mapped to ingredients, in the eight-column layout."""
    return harmonize_medications(mimic4.build_drug_inputs(spark, data_dir),
                                 mimic4.build_med_orders(spark, data_dir),
                                 build_drug_map(spark, data_dir))


def run_harmonize_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the harmonized medication table."""
    return materialize(spark, build_harmonized_medications(spark, data_dir), "harmonized_medications")


def run_export_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drug map as JSON records and label prevalence as ``;`` CSV."""
    dmap = materialize(spark, build_drug_map(spark, data_dir), "drug_map")
    record = mapping_record(dmap)
    out = run_dir(spark, "drug_mapping")
    record.write.mode("overwrite").json(f"{out}/ingredients_json")
    (build_label_prevalence(spark, data_dir).write.mode("overwrite")
     .option("sep", ";").option("header", True).csv(f"{out}/label_prevalence_csv"))
    return spark.read.schema(record.schema).json(f"{out}/ingredients_json")


def expand_brands(ingredients: DataFrame, concepts: DataFrame, relations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Concepts of each ingredient of exactly that name, and the brand names the vocabulary relates to them.

    Returns ``(ingredient, ingredient_concept_id)`` and the same with ``brand_name``.
    """
    named = concepts.select(F.col("concept_name").alias("ingredient"), F.col("concept_id").alias("ingredient_concept_id"))
    found = named.join(bounded_broadcast(ingredients.select("ingredient").distinct()), "ingredient")
    pairs = relations.where(F.col("relationship_id") == "Has brand name").select(
        F.col("concept_id_1").alias("ingredient_concept_id"), F.col("concept_id_2").alias("concept_id"))
    brands = found.join(pairs, "ingredient_concept_id").join(concepts.select("concept_id", "concept_name"), "concept_id")
    return found, brands.select("ingredient", "ingredient_concept_id", F.col("concept_name").alias("brand_name")).distinct()


def run_expand_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ingredient's concepts and, as ``;`` CSV, its brands; return the brands.

    Fails if an ingredient is listed twice.
    """
    listed = _t(spark, data_dir, "code_map").where(F.col("kind") == "ingredient").select(F.col("target").alias("ingredient"))
    duplicate_audit(listed, "ingredient", raise_on_duplicates=True)
    found, brands = expand_brands(listed, _t(spark, data_dir, "concept"), _t(spark, data_dir, "concept_relationship"))
    materialize(spark, found, "ingredient_concepts")
    brands = materialize(spark, brands, "brands")
    brands.write.option("sep", ";").option("header", True).csv(run_dir(spark, "brands_csv"))
    return brands


EXPAND_BRANDS_SQL = """
SELECT DISTINCT i.concept_name AS ingredient, i.concept_id AS ingredient_concept_id, b.concept_name AS brand_name
FROM concept i JOIN concept_relationship r ON r.concept_id_1 = i.concept_id AND r.relationship_id = 'Has brand name'
JOIN concept b ON b.concept_id = r.concept_id_2
WHERE i.concept_name IN (SELECT target FROM code_map WHERE kind = 'ingredient')
"""


def build_route_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route concept of every medication order (0 for known unmapped routes, NULL if unlisted)."""
    return route_concepts(_t(spark, data_dir, "med_orders"), _t(spark, data_dir, "code_map"))


def build_infusion_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infusion rate unit read out of every medication order's drug name."""
    orders = _t(spark, data_dir, "med_orders")
    return orders.select("medicationid", "drugname", extract_infusion_unit(F.col("drugname")).alias("unit"))


def build_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ingredients, and per label source the labels that map to one."""
    return mapping_coverage(build_drug_map(spark, data_dir))


def build_mapping_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source label with its canonical target: variables and ingredients."""
    return mapping_catalog(_t(spark, data_dir, "variable_map"), build_drug_map(spark, data_dir))


def run_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated ingredient names; raise if there are any."""
    rows = _t(spark, data_dir, "code_map").where(F.col("kind") == "ingredient")
    return duplicate_audit(rows, "source_label", raise_on_duplicates=True)


# ------------------------------------- the same queries in DuckDB SQL, for tests

DRUG_LABELS_SQL = """
labels AS (
  SELECT DISTINCT 'inputs' AS source, i.label FROM item_dictionary i
  WHERE i.itemid IN (SELECT itemid FROM drug_inputs)
  UNION SELECT DISTINCT 'orders', drugname FROM med_orders WHERE drugname IS NOT NULL
), ingr AS (
  SELECT target AS ingredient, coalesce(concept_id, 0) AS concept_id FROM code_map WHERE kind = 'ingredient'
), aliases AS (
  SELECT ingredient, ingredient AS alias FROM ingr
  UNION SELECT target, source_label FROM code_map
  WHERE kind IN ('brand', 'synonym') AND target IN (SELECT ingredient FROM ingr)
), dmap AS (
  SELECT DISTINCT l.source, l.label, a.ingredient, g.concept_id
  FROM labels l JOIN aliases a
    ON contains(' ' || lower(translate(l.label, '/,-.():', '       ')) || ' ', ' ' || lower(a.alias) || ' ')
  JOIN ingr g ON g.ingredient = a.ingredient
)"""

DRUG_MAP_SQL = f"WITH {DRUG_LABELS_SQL} SELECT * FROM dmap"

LABEL_PREVALENCE_SQL = """
SELECT i.label AS drugname, count(DISTINCT d.stay_id) AS n,
       count(DISTINCT d.stay_id) / (SELECT count(DISTINCT stay_id) FROM stays) AS share
FROM drug_inputs d JOIN item_dictionary i ON d.itemid = i.itemid
WHERE i.category IN ('Medications', 'Antibiotics', 'Fluids/Intake', 'Blood Products/Colloids')
GROUP BY 1
"""

RANK_PREVALENCE_SQL = f"""
WITH p AS ({LABEL_PREVALENCE_SQL})
SELECT drugname, n, (rank() OVER (ORDER BY n DESC))::INTEGER AS rank FROM p
"""

DOMINANT_UNIT_SQL = f"""
WITH e AS ({mimic4.DRUG_INPUTS_SQL}),
c AS (SELECT original_drugname, dose_unit, count(*) AS k FROM e WHERE dose_unit IS NOT NULL GROUP BY 1, 2),
u AS (SELECT original_drugname, arg_min(dose_unit, (-k, dose_unit)) AS unit FROM c GROUP BY 1)
SELECT e.stay_id, e.start, e.original_drugname, e.dose_unit, u.unit,
       CASE WHEN e.dose_unit = u.unit THEN e.dose END AS quantity
FROM e LEFT JOIN u ON e.original_drugname = u.original_drugname
"""

HARMONIZED_MEDICATIONS_SQL = f"""
WITH {DRUG_LABELS_SQL},
ins AS ({mimic4.DRUG_INPUTS_SQL}),
ords AS ({mimic4.MED_ORDERS_SQL}),
meds AS (
  SELECT 'inputs' AS src, stay_id, start, dose, dose_unit, route, "end", original_drugname FROM ins
  UNION ALL
  SELECT 'orders', stay_id, start, dose, dose_unit, route, "end", original_drugname FROM ords
)
SELECT DISTINCT 'mimic4-' || m.stay_id AS patient, m.start, m.dose, m.dose_unit, m.route, m."end",
       m.original_drugname, d.ingredient AS variable
FROM meds m JOIN dmap d ON d.source = m.src AND d.label = m.original_drugname
"""

ROUTE_CONCEPTS_SQL = """
WITH r AS (SELECT source_label, arg_max(concept_id, pos) AS concept_id FROM code_map WHERE kind = 'route' GROUP BY 1)
SELECT m.medicationid, m.routeadmin, r.concept_id AS route_concept_id
FROM med_orders m LEFT JOIN r ON m.routeadmin = r.source_label
"""

INFUSION_UNITS_SQL = """
WITH t AS (SELECT medicationid, drugname,
                  trim(replace(split_part(drugname, '(', 2), ')', ''), ' ') AS u,
                  contains(drugname, '(') AS has_paren
           FROM med_orders)
SELECT medicationid, drugname,
       CASE WHEN has_paren AND u IN ('ml/hr', 'mcg/kg/min', 'units/hr', 'mg/hr', 'mcg/min', 'mcg/hr',
            'mcg/kg/hr', 'mg/min', 'units/min', 'ml', 'units/kg/hr', 'mg/kg/min', 'mg/kg/hr',
            'nanograms/kg/min') THEN u END AS unit
FROM t
"""

MAPPING_COVERAGE_SQL = f"""
WITH {DRUG_LABELS_SQL}
SELECT source, count(DISTINCT ingredient) AS n_ingredients, count(DISTINCT label) AS n_labels
FROM dmap GROUP BY 1
"""

MAPPING_CATALOG_SQL = f"""
WITH {DRUG_LABELS_SQL}
SELECT DISTINCT 'variable' AS kind, source_label AS label, blended AS target, categories AS category
FROM variable_map WHERE source_label IS NOT NULL
UNION
SELECT DISTINCT 'drug', label, ingredient, source FROM dmap
"""

DUPLICATE_AUDIT_SQL = """
SELECT source_label, count(*) AS n FROM code_map WHERE kind = 'ingredient' GROUP BY 1 HAVING count(*) > 1
"""
