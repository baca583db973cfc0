"""How patients' readings change after each drug."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, MICROS_PER_DAY, MICROS_PER_HOUR
from wardflow.operators.fill import as_of
from wardflow.operators.tasks import deal
from wardflow.plans import drugs, eicu, harmonize
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table


def numeric_variables(variable_map: DataFrame) -> list[str]:
    """Sorted canonical names of the registry's numeric variables."""
    return sorted(r[0] for r in variable_map.where("is_numeric = 1").select("blended").distinct().collect())


def readings_by_stop(readings: DataFrame, stops: DataFrame, names: list[str], tasks: int | None = None) -> DataFrame:
    """The latest value of each variable up to each stop, as ``patient, time`` and a column per name.

    ``stops`` has the ``patient`` and ``time`` of each moment that will be asked
    for.  Readings between two stops can't be told apart by such questions, so
    only the latest is kept, under the time of the next stop of its day or, if
    there is none, of the day's end.  Readings at one time are averaged.  Days
    of stays are dealt to ``tasks`` tasks, if given.
    """
    rows = readings.where("value is not null").select("patient", "time", "variable", "value").unionByName(
        stops.select("patient", "time", F.col("time").alias("stop")), allowMissingColumns=True)
    day = F.floor(F.col("time") / F.lit(MICROS_PER_DAY)).cast("long")
    later = Window.partitionBy("patient", "day").orderBy(F.col("time").desc())
    until = F.coalesce(F.min("stop").over(later), (F.col("day") + 1) * F.lit(MICROS_PER_DAY) - 1)
    held = deal(rows.withColumn("day", day), tasks, "patient", "day").withColumn("until", until).where("variable is not null")
    latest = held.groupBy("patient", "day", "until", "variable", "time").agg(F.avg("value").alias("value")).groupBy(
        "patient", "day", "until", "variable").agg(F.max_by("value", "time").alias("value"))
    wide = latest.groupBy("patient", "day", "until").pivot("variable", names).agg(F.max("value"))
    return wide.select("patient", F.col("until").alias("time"), *[F.col(f"`{n}`") for n in names])


def drug_response(exposures: DataFrame, readings: DataFrame, names: list[str],
                  hours_after: float = DEFAULT.drug_exposure_hours, tasks: int | None = None) -> DataFrame:
    """Mean change of each variable from before to during each drug's exposures.

    ``before`` is the latest reading up to an exposure's start; ``after`` the
    latest one later than that and at most ``hours_after`` past its end.
    Readings at one time are averaged.  Exposures that lack either don't
    count for that variable.

    Both ends of an exposure look up all variables at once, so rows grow with
    exposures and readings, not with their product.  Only the latest readings
    before each end take part, in shuffles of ``tasks`` tasks, if given.
    """
    spark = readings.sparkSession
    window_end = F.col("end") + F.lit(int(hours_after * MICROS_PER_HOUR))
    ends = F.array(F.struct(F.col("start").alias("time"), F.lit(False).alias("during")),
                   F.struct(window_end.alias("time"), F.lit(True).alias("during")))
    # Looking up reads both inputs twice, so they are written once.
    given = materialize(spark, exposures.where(F.col("variable").isNotNull()).select(
        "patient", F.col("variable").alias("ingredient"), "start", "end").distinct(), "exposures")
    asked = given.select("*", F.inline(ends))
    wide = materialize(spark, readings_by_stop(readings, asked.select("patient", "time").distinct(), names, tasks), "readings_by_stop")
    # An exposure's start is a stop, so a reading kept under a later time was taken after it.
    seen = as_of(asked, wide, names, MICROS_PER_DAY, tasks=tasks)
    cells, pairs = [], []
    for i, n in enumerate(names):
        reading = F.col(f"`{n}`")
        cells += [F.max(F.when(~F.col("during"), reading["value"])).alias(f"before{i}"),
                  F.max(F.when(F.col("during") & (reading["time"] > F.col("start")), reading["value"])).alias(f"after{i}")]
        pairs.append(F.struct(F.lit(n).alias("variable"), F.col(f"before{i}").alias("before"), F.col(f"after{i}").alias("after")))
    changes = seen.groupBy("patient", "ingredient", "start", "end").agg(*cells).select(
        "patient", "ingredient", F.inline(F.array(*pairs))).where("before is not null and after is not null")
    per_patient = changes.groupBy("patient", "ingredient", "variable").agg(
        F.count("*").alias("n"), F.sum("before").alias("before"), F.sum("after").alias("after"),
        F.sum(F.col("after") - F.col("before")).alias("change"))
    n = F.sum("n")
    return per_patient.groupBy(harmonize.source_of(F.col("patient")).alias("source_dataset"), "ingredient", "variable").agg(
        n.alias("n_exposures"), F.count("*").alias("n_patients"), (F.sum("before") / n).alias("mean_before"),
        (F.sum("after") / n).alias("mean_after"), (F.sum("change") / n).alias("mean_change"))


def build_drug_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes after each drug of both hospitals."""
    names = numeric_variables(read_table(spark, data_dir, "variable_map"))
    readings = harmonize.build_harmonized_measurements(spark, data_dir).unionByName(eicu.build_unit_readings(spark, data_dir))
    given = ["patient", "variable", "start", "end"]
    exposures = drugs.build_harmonized_medications(spark, data_dir).select(*given).unionByName(
        eicu.build_unit_drugs(spark, data_dir).select(*given))
    return drug_response(exposures, readings.where(F.col("variable").isin(names)), names,
                         tasks=harmonize.reading_tasks(spark, data_dir) + eicu.event_tasks(spark, data_dir))


def run_drug_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the changes after each drug."""
    return materialize(spark, build_drug_response(spark, data_dir), "drug_response")


# The same over tables ``exposures`` and ``readings``, with every reading of a patient tried for each exposure.
DRUG_RESPONSE_SQL = """
WITH r AS (SELECT patient, time, variable, avg(value) AS value FROM readings GROUP BY ALL),
e AS (SELECT DISTINCT patient, variable AS ingredient, start, "end" FROM exposures WHERE variable IS NOT NULL),
p AS (
  SELECT e.patient, e.ingredient, e.start, e."end", r.variable,
    arg_max(r.value, r.time) FILTER (r.time <= e.start) AS before,
    arg_max(r.value, r.time) FILTER (r.time > e.start AND r.time <= e."end" + 7200000000) AS after
  FROM e JOIN r USING (patient) GROUP BY ALL
)
SELECT split_part(patient, '-', 1) AS source_dataset, ingredient, variable, count(*) AS n_exposures,
  count(DISTINCT patient) AS n_patients, avg(before) AS mean_before, avg(after) AS mean_after, avg(after - before) AS mean_change
FROM p WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL
"""
