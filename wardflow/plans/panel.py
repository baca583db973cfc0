"""Hourly panels and wide per-instant tables built from harmonized readings.

* ``hourly_panel``: readings resampled onto each stay's hourly grid (mean or
  last value per hour, as the registry says), one column per variable, with
  the clock hour of day.  Grid hour 0 is dropped.
* ``clean_panel``: the panel clipped with percentiles fitted on all its
  values and forward-filled within each stay, written sharded by stay.
* ``format_wide``: one bounded row per stay and instant, with the Glasgow
  Coma Scale total derived from its components where absent.

Variable columns are named from the registry, so pivots never scan the
data to discover them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, MICROS_PER_DAY, MICROS_PER_HOUR, Settings
from wardflow.functions.codes import clamp
from wardflow.functions.keys import namespace_id
from wardflow.functions.timeops import hour_of_day_fraction, offset_from_timestamp, whole_hours
from wardflow.operators.fill import forward_fill
from wardflow.operators.quantiles import fit_quantiles, robust_scale, trim_percentiles
from wardflow.operators.reshape import long_to_wide
from wardflow.operators.resample import hourly_mean, hourly_states, last_grid_hour, resample_hourly
from wardflow.operators.tasks import deal, task_count
from wardflow.plans import drugs, harmonize, mimic4
from wardflow.sources.sinks import materialize, write_by_stay, write_parquet
from wardflow.sources.tables import read_table
from wardflow.session import run_dir

SOURCE = mimic4.SOURCE
GCS_TOTAL = "glasgow_coma_score"
GCS_PARTS = ("glasgow_coma_score_eye", "glasgow_coma_score_motor", "glasgow_coma_score_verbal")
# Labels of the charted coma-scale components, for pairing them by instant.
GCS_CHART_LABELS = {"eye": "GCS - Eye Opening", "motor": "GCS - Motor Response",
                    "verbal": "GCS - Verbal Response"}


def registry_variables(variable_map: DataFrame) -> list[str]:
    """Sorted canonical names of the registry (a registry-sized list)."""
    return sorted(r[0] for r in variable_map.select("blended").distinct().collect())


def registry_labels(variable_map: DataFrame) -> list[str]:
    """Sorted source labels of the registry."""
    return sorted(r[0] for r in variable_map.where(F.col("source_label").isNotNull())
                  .select("source_label").distinct().collect())


def aggregation_methods(variable_map: DataFrame) -> DataFrame:
    """``variable -> agg`` (mean or last) per canonical name."""
    return variable_map.groupBy(F.col("blended").alias("variable")).agg(F.max("agg_method").alias("agg"))


def registry_bounds(variable_map: DataFrame) -> dict[str, tuple]:
    """``variable -> (user_min, user_max)``; either bound may be None."""
    rows = variable_map.groupBy("blended").agg(F.max("user_min").alias("lo"), F.max("user_max").alias("hi")).collect()
    return {r["blended"]: (r["lo"], r["hi"]) for r in rows}


def registry_methods(variable_map: DataFrame) -> dict[str, str]:
    """``variable -> 'mean' | 'last'`` for every canonical name (registry-sized)."""
    return {r["variable"]: r["agg"] for r in aggregation_methods(variable_map).collect()}


def hourly_panel(harmonized: DataFrame, variable_map: DataFrame, stays: DataFrame,
                 source: str = SOURCE, tasks: int | None = None) -> DataFrame:
    """One row per stay and grid hour >= 1, one column per registry variable.

    A reading goes to the grid hour at or before it, capped at the stay's
    last grid hour (see :mod:`wardflow.operators.resample`).  Per hour, a
    variable's value is the mean of its readings, or for ``last`` variables
    the reading with the largest time (ties: the largest value).

    Readings stay in long form until each hour has one value per variable;
    only these are pivoted.  Each shuffle has ``tasks`` tasks, if given.
    """
    rows = harmonized.where(F.col("time") >= 0)
    clock = stays.groupBy(namespace_id(source, F.col("stay_id")).alias("patient")).agg(F.max("intime").alias("intime"))
    per_stay = (rows.groupBy("patient").agg(last_grid_hour(F.max("time")).alias("__last"))
                .join(clock, "patient", "left"))
    panel = hourly_values(rows, registry_methods(variable_map), per_stay, tasks)
    hour_of_day = F.coalesce(hour_of_day_fraction(F.col("intime"), F.col("time").cast("double"), with_seconds=False),
                             F.lit(0.0))
    return panel.withColumn("hour", hour_of_day).select(
        "patient", "time", "hour", *[F.col(f"`{c}`") for c in panel.columns if c not in ("patient", "time", "intime")])


def hourly_values(rows: DataFrame, methods: dict[str, str], per_stay: DataFrame, tasks: int | None = None) -> DataFrame:
    """``patient, time, intime`` and a column per variable for every grid hour from 1 to ``__last``.

    ``per_stay`` has one row ``patient, __last, intime`` per stay; ``rows`` are
    the readings at ``time >= 0`` of these stays.
    """
    names = sorted(methods)
    latest = F.col("variable").isin([n for n in names if methods[n] == "last"])
    keys = ["patient", "hour", "intime"]
    values = hourly_states(rows, per_stay, tasks=tasks).where(F.col("hour") >= 1).select(
        *keys, "variable", F.when(latest, F.col("__l")).otherwise(hourly_mean()).cast("double").alias("value"))
    # The grid's hours come as rows without a variable, so hours without readings get a row too.
    grid = deal(per_stay, tasks, "patient").where(F.col("__last") >= 1).select(
        "patient", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__last"))).alias("hour"), "intime",
        F.lit(None).cast("string").alias("variable"), F.lit(None).cast("double").alias("value"))
    panel = deal(values.unionByName(grid), tasks, "patient").groupBy(*keys).pivot("variable", names).agg(F.max("value"))
    return panel.select("patient", F.col("hour").alias("time"), "intime", *[F.col(f"`{n}`") for n in names])


def drug_exposure_hours(harmonized: DataFrame, medications: DataFrame,
                        exposure_hours: float = DEFAULT.drug_exposure_hours) -> DataFrame:
    """Stay grid hours (>= 1) during which each ingredient counts as given.

    A drug exposure from ``start`` to ``end`` covers the closed interval
    ``[start, end + exposure_hours]``; grid hour ``h`` (``[h, h + 1)`` hours since
    admission) is exposed when it overlaps that interval.  Hours are those
    of the stay's hourly panel: 1 up to the last grid hour of its readings.
    Returns one ``patient, time, variable`` row per exposed hour and
    ingredient.  Each interval is clamped to its stay's grid before it is
    expanded, so no row count grows beyond the stay's length in hours.
    """
    last = (harmonized.where(F.col("time") >= 0).groupBy("patient")
            .agg(last_grid_hour(F.max("time")).alias("__last")))
    tail = F.lit(int(exposure_hours * MICROS_PER_HOUR))
    first_h = F.greatest(F.lit(1).cast("long"), F.floor(F.col("start") / F.lit(MICROS_PER_HOUR)).cast("long"))
    last_h = F.least(F.col("__last"), F.floor((F.col("end") + tail) / F.lit(MICROS_PER_HOUR)).cast("long"))
    ev = (medications.where(F.col("variable").isNotNull()).select("patient", "start", "end", "variable")
          .join(last, "patient")
          .withColumns({"__first": first_h, "__lasth": last_h})
          .where(F.col("__first") <= F.col("__lasth")))
    # Keyed by hour too, so the repeat removal spreads one stay's many exposures over tasks.
    return (ev.select("patient", F.explode(F.sequence("__first", "__lasth")).alias("time"), "variable")
            .repartition("patient", "time", "variable").distinct())


def panel_statistics(panel: DataFrame, value_cols: list[str]) -> DataFrame:
    """Fitted ``variable, lo, m, hi`` over all non-NULL panel values."""
    long = panel.unpivot([], value_cols, "variable", "value").where(F.col("value").isNotNull())
    return fit_quantiles(long, "variable", "value")


def clean_panel(panel: DataFrame, value_cols: list[str], settings: Settings = DEFAULT,
                tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Scale (clip by default) and forward-fill the panel; returns ``(panel, statistics)``.

    The statistics table has one row per variable; it is read back to build
    literal bounds for each column.  Stays are filled by ``tasks`` tasks, if given.
    """
    fitted = panel_statistics(panel, value_cols)
    collected = fitted.collect()
    rows = {r["variable"]: r for r in collected}
    stats = panel.sparkSession.createDataFrame(collected, fitted.schema)
    out = panel
    for c in value_cols:
        s = rows.get(c)
        if s is None:
            continue
        lo, m, hi = F.lit(s["lo"]), F.lit(s["m"]), F.lit(s["hi"])
        v = F.col(f"`{c}`")
        if settings.ts_normalize:
            rng = s["hi"] - s["lo"]
            v = F.lit(2.0) * F.try_divide(v - lo, F.lit(rng)) - F.lit(1.0) if rng else F.lit(None).cast("double")
            if settings.ts_clip:
                v = clamp(v, F.lit(-4.0), F.lit(4.0))
        elif settings.ts_clip:
            v = clamp(v, m - F.lit(4.0) * (m - lo), m + F.lit(4.0) * (hi - m))
        out = out.withColumn(c, v)
    if settings.ts_forward_fill:
        out = forward_fill(deal(out, tasks, "patient"), value_cols, "patient", "time")
    if settings.ts_fill_median:
        out = out.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(rows[c]["m"]))
                               for c in value_cols if c in rows})
    return out, stats


def instant_means(harmonized: DataFrame, names: list[str]) -> DataFrame:
    """One row per stay and instant, one averaged column per name."""
    return long_to_wide(harmonized, ["patient", "time"], names)


def format_wide(harmonized: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Per-instant wide rows, each value clamped to its registry bounds.

    The Glasgow total is its own value if charted, else the sum of the three
    clamped components at that instant when all are present.
    """
    names = registry_variables(variable_map)
    bounds = registry_bounds(variable_map)
    wide = instant_means(harmonized, names)
    exprs = {}
    for n in names:
        lo, hi = bounds.get(n, (None, None))
        exprs[n] = clamp(F.col(f"`{n}`"), None if lo is None else F.lit(lo), None if hi is None else F.lit(hi))
    wide = wide.withColumns(exprs)
    if GCS_TOTAL in names and all(p in names for p in GCS_PARTS):
        parts = [F.col(p) for p in GCS_PARTS]
        wide = wide.withColumn(GCS_TOTAL, F.coalesce(F.col(GCS_TOTAL), parts[0] + parts[1] + parts[2]))
    return wide.select("patient", "time", *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def gcs_total(harmonized: DataFrame) -> DataFrame:
    """Coma-scale components per instant and the total (charted, else summed)."""
    rows = harmonized.where(F.col("variable").isin(GCS_TOTAL, *GCS_PARTS))
    wide = long_to_wide(rows, ["patient", "time"], [GCS_TOTAL, *GCS_PARTS])
    eye, motor, verbal = (F.col(p) for p in GCS_PARTS)
    return wide.select("patient", "time", eye.alias("eye"), motor.alias("motor"), verbal.alias("verbal"),
                       F.coalesce(F.col(GCS_TOTAL), eye + motor + verbal).alias("gcs"))


def join_components(chart: DataFrame, items: DataFrame) -> DataFrame:
    """Each eye score with the motor and verbal scores charted at the same instant."""
    codes = items.where(F.col("label").isin(*GCS_CHART_LABELS.values())).select("itemid", "label")
    ev = mimic4.keep_items(chart.select("stay_id", "charttime", "itemid", "valuenum")
                           .where(F.col("valuenum").isNotNull()), codes)
    part = {k: ev.where(F.col("label") == v).select("stay_id", "charttime", F.col("valuenum").alias(k))
            for k, v in GCS_CHART_LABELS.items()}
    return (part["eye"].join(part["motor"], ["stay_id", "charttime"], "left")
            .join(part["verbal"], ["stay_id", "charttime"], "left")
            .select("stay_id", "charttime", "eye", "motor", "verbal"))


def los_from_events(chart: DataFrame, stays: DataFrame) -> DataFrame:
    """Length of stay as the largest reading time since admission, in days."""
    # The latest reading per stay first (a partial aggregate), then one join per stay.
    last = chart.where(F.col("stay_id").isNotNull()).groupBy("stay_id").agg(F.max("charttime").alias("__t"))
    ev = last.join(stays.select("stay_id", "intime"), "stay_id")
    t = offset_from_timestamp(F.col("__t"), F.col("intime"))
    return ev.select("stay_id", (t / F.lit(float(MICROS_PER_DAY))).alias("los"))


def admission_mean(chart: DataFrame, stays: DataFrame, items: DataFrame, hours: float = DEFAULT.flat_hr_from_adm,
                   weight_label: str = "Admission Weight (Kg)", height_label: str = "Height (cm)") -> DataFrame:
    """Mean weight and height of readings before ``hours`` after admission."""
    codes = items.where(F.col("label").isin(weight_label, height_label)).select("itemid", "label")
    ev = (mimic4.keep_items(chart.select("stay_id", "charttime", "itemid", "valuenum")
                            .where(F.col("valuenum").isNotNull()), codes)
          .join(stays.select("stay_id", "intime"), "stay_id"))
    ev = ev.where(offset_from_timestamp(F.col("charttime"), F.col("intime")) < F.lit(int(hours * MICROS_PER_HOUR)))
    return ev.groupBy("stay_id").agg(
        F.avg(F.when(F.col("label") == weight_label, F.col("valuenum"))).alias("weight"),
        F.avg(F.when(F.col("label") == height_label, F.col("valuenum"))).alias("height"))


def time_features(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Add whole hours since admission and the clock hour of day as a fraction."""
    ev = events.join(stays.select("stay_id", "intime"), "stay_id", "left")
    hours_f = F.col("time") / F.lit(float(MICROS_PER_HOUR))
    hour = F.coalesce(hour_of_day_fraction(F.col("intime"), hours_f, with_seconds=True), F.lit(0.0))
    return ev.select("stay_id", "time", "variable", "value", whole_hours(F.col("time")).alias("hours"),
                     hour.alias("hour"))


# ---------------------------------------------------------------- jobs


def _t(spark, d, name):
    return read_table(spark, d, name)


def build_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly panel of the database's harmonized readings."""
    return hourly_panel(harmonize.build_harmonized_measurements(spark, data_dir),
                        _t(spark, data_dir, "variable_map"), _t(spark, data_dir, "stays"),
                        tasks=harmonize.reading_tasks(spark, data_dir))


def build_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized readings aggregated per stay, grid hour and variable."""
    vm = _t(spark, data_dir, "variable_map")
    return resample_hourly(harmonize.build_harmonized_measurements(spark, data_dir), aggregation_methods(vm),
                           tasks=harmonize.reading_tasks(spark, data_dir))


def build_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly panel with each stay's last known values carried forward."""
    names = registry_variables(_t(spark, data_dir, "variable_map"))
    panel = build_hourly_panel(spark, data_dir)
    return forward_fill(panel, names, "patient", "time").select("patient", "time", *[f"`{n}`" for n in names])


def run_clean_panel(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the cleaned panel sharded by stay and its fitted statistics; return the panel."""
    names = registry_variables(_t(spark, data_dir, "variable_map"))
    # The panel is read three times (statistics, range bounds, rows), so it is written once.
    hourly = materialize(spark, build_hourly_panel(spark, data_dir), "hourly_panel")
    tasks = harmonize.reading_tasks(spark, data_dir)
    cleaned, stats = clean_panel(hourly, names, settings, tasks)
    out = run_dir(spark, "clean_panel")
    write_parquet(stats, f"{out}/statistics")
    write_by_stay(cleaned, f"{out}/panel", key="patient", order="time", n_shards=settings.n_shards, n_files=tasks)
    return spark.read.parquet(f"{out}/panel").select(*cleaned.columns)


def build_drug_exposure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel hours of every stay during which each ingredient counts as given."""
    return drug_exposure_hours(harmonize.build_harmonized_measurements(spark, data_dir),
                               drugs.build_harmonized_medications(spark, data_dir))


def build_format_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-instant wide rows of the harmonized readings, bounded, with the coma-scale total."""
    return format_wide(harmonize.build_harmonized_measurements(spark, data_dir), _t(spark, data_dir, "variable_map"))


def build_gcs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coma-scale components and total per stay and instant."""
    return gcs_total(harmonize.build_harmonized_measurements(spark, data_dir))


def build_join_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted eye scores paired with motor and verbal scores of the same instant."""
    return join_components(_t(spark, data_dir, "chart_readings"), _t(spark, data_dir, "item_dictionary"))


def build_los_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's length of stay taken as its last reading time."""
    return los_from_events(_t(spark, data_dir, "chart_readings"), _t(spark, data_dir, "stays"))


def build_admission_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean early weight and height of every stay."""
    return admission_mean(_t(spark, data_dir, "chart_readings"), _t(spark, data_dir, "stays"),
                          _t(spark, data_dir, "item_dictionary"))


def build_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart events with whole hours since admission and the hour of day."""
    return time_features(mimic4.build_chart_events(spark, data_dir), _t(spark, data_dir, "stays"))


def build_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart events pivoted to one row per stay and time, one column per registry label.

    Events are shuffled by stay and time first, so a large stay spreads over many tasks.
    """
    labels = registry_labels(_t(spark, data_dir, "variable_map"))
    events = deal(mimic4.build_chart_events(spark, data_dir), task_count(_t(spark, data_dir, "chart_readings")), "stay_id", "time")
    return long_to_wide(events, ["stay_id", "time"], labels)


def build_fit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th, 50th and 95th percentiles of every harmonized variable."""
    return fit_quantiles(harmonize.build_harmonized_measurements(spark, data_dir))


def build_robust_scale(spark: SparkSession, data_dir: str, clip: bool = True, normalize: bool = False) -> DataFrame:
    """Harmonized readings scaled with their variable's fitted percentiles."""
    h = materialize(spark, harmonize.build_harmonized_measurements(spark, data_dir), "harmonized_measurements")
    return robust_scale(h, fit_quantiles(h), clip=clip, normalize=normalize).select(
        "patient", "time", "variable", "value")


def build_trim_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized readings blanked outside their variable's 1st to 99th percentiles."""
    h = materialize(spark, harmonize.build_harmonized_measurements(spark, data_dir), "harmonized_measurements")
    return trim_percentiles(h).select("patient", "time", "variable", "value")


def run_write_by_stay(spark: SparkSession, data_dir: str, n_shards: int = DEFAULT.n_shards) -> DataFrame:
    """Write the chart events into stay shards and return the written rows."""
    out = run_dir(spark, "chart_events_by_stay")
    write_by_stay(mimic4.build_chart_events(spark, data_dir), out, key="stay_id", order="time", n_shards=n_shards)
    return spark.read.parquet(out).select("stay_id", "time", "variable", "value", F.col("shard").cast("int"))


# ------------------------------------- the same queries in DuckDB SQL, for tests

_H = harmonize.HARMONIZED_MEASUREMENTS_SQL

RESAMPLED_SQL = f"""
WITH h AS (SELECT * FROM ({_H}) WHERE time >= 0),
last_t AS (SELECT patient, floor((greatest(floor(max(time) / 1000000), 3601) - 1) / 3600)::BIGINT AS last_h
           FROM h GROUP BY 1),
m AS (SELECT blended AS variable, max(agg_method) AS agg FROM variable_map GROUP BY 1),
b AS (SELECT h.*, least(floor(h.time / 3600000000)::BIGINT, l.last_h) AS hour FROM h JOIN last_t l USING (patient))
SELECT b.patient, b.hour, b.variable,
       CASE WHEN max(m.agg) = 'last' THEN arg_max(b.value, (b.time, b.value)) ELSE avg(b.value) END AS value
FROM b LEFT JOIN m ON b.variable = m.variable
GROUP BY 1, 2, 3
"""

TIME_FEATURES_SQL = f"""
SELECT e.stay_id, e.time, e.variable, e.value, floor(e.time / 3600000000)::BIGINT AS hours,
       coalesce(((hour(s.intime) + minute(s.intime) / 60.0 + second(s.intime) / 3600.0 + e.time / 3600000000.0)
                 % 24 + 24) % 24 / 24.0, 0.0) AS hour
FROM ({mimic4.CHART_EVENTS_SQL}) e LEFT JOIN stays s ON e.stay_id = s.stay_id
"""

GCS_TOTAL_SQL = f"""
WITH h AS (SELECT * FROM ({_H}) WHERE variable IN ('glasgow_coma_score', 'glasgow_coma_score_eye',
                                                   'glasgow_coma_score_motor', 'glasgow_coma_score_verbal')),
w AS (SELECT patient, time,
        avg(value) FILTER (WHERE variable = 'glasgow_coma_score_eye') AS eye,
        avg(value) FILTER (WHERE variable = 'glasgow_coma_score_motor') AS motor,
        avg(value) FILTER (WHERE variable = 'glasgow_coma_score_verbal') AS verbal,
        avg(value) FILTER (WHERE variable = 'glasgow_coma_score') AS total
      FROM h GROUP BY 1, 2)
SELECT patient, time, eye, motor, verbal, coalesce(total, eye + motor + verbal) AS gcs FROM w
"""

JOIN_COMPONENTS_SQL = """
WITH e AS (SELECT c.stay_id, c.charttime, c.valuenum, i.label FROM chart_readings c
           JOIN item_dictionary i ON c.itemid = i.itemid WHERE c.valuenum IS NOT NULL)
SELECT a.stay_id, a.charttime, a.valuenum AS eye, b.valuenum AS motor, v.valuenum AS verbal
FROM (SELECT * FROM e WHERE label = 'GCS - Eye Opening') a
LEFT JOIN (SELECT * FROM e WHERE label = 'GCS - Motor Response') b
  ON a.stay_id = b.stay_id AND a.charttime = b.charttime
LEFT JOIN (SELECT * FROM e WHERE label = 'GCS - Verbal Response') v
  ON a.stay_id = v.stay_id AND a.charttime = v.charttime
"""

LOS_FROM_EVENTS_SQL = """
SELECT c.stay_id, max(epoch_us(c.charttime) - epoch_us(s.intime)) / 86400000000.0 AS los
FROM chart_readings c JOIN stays s ON c.stay_id = s.stay_id GROUP BY 1
"""

ADMISSION_MEAN_SQL = """
SELECT c.stay_id,
       avg(c.valuenum) FILTER (WHERE i.label = 'Admission Weight (Kg)') AS weight,
       avg(c.valuenum) FILTER (WHERE i.label = 'Height (cm)') AS height
FROM chart_readings c JOIN stays s ON c.stay_id = s.stay_id JOIN item_dictionary i ON c.itemid = i.itemid
WHERE c.valuenum IS NOT NULL AND i.label IN ('Admission Weight (Kg)', 'Height (cm)')
  AND epoch_us(c.charttime) - epoch_us(s.intime) < 5 * 3600000000
GROUP BY 1
"""

FIT_QUANTILES_SQL = f"""
WITH q AS (SELECT variable, quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.5) AS m,
                  quantile_cont(value, 0.95) AS hi FROM ({_H}) GROUP BY 1)
SELECT variable, CASE WHEN lo = hi THEN 0.5 * m ELSE lo END AS lo, m,
       CASE WHEN lo = hi THEN 2.0 * m ELSE hi END AS hi FROM q
"""

ROBUST_SCALE_SQL = f"""
WITH h AS ({_H}), q AS ({FIT_QUANTILES_SQL})
SELECT h.patient, h.time, h.variable,
  CASE WHEN q.hi - q.lo = 0 THEN NULL
       WHEN h.value < q.m - 4 * (q.m - q.lo) THEN q.m - 4 * (q.m - q.lo)
       WHEN h.value > q.m + 4 * (q.hi - q.m) THEN q.m + 4 * (q.hi - q.m)
       ELSE h.value END AS value
FROM h LEFT JOIN q ON h.variable = q.variable
"""

TRIM_PERCENTILES_SQL = f"""
WITH h AS ({_H}),
q AS (SELECT variable, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM h GROUP BY 1)
SELECT h.patient, h.time, h.variable,
       CASE WHEN h.value < q.lo OR h.value > q.hi THEN NULL ELSE h.value END AS value
FROM h LEFT JOIN q ON h.variable = q.variable
"""

DRUG_EXPOSURE_HOURS_SQL = f"""
WITH h AS (SELECT * FROM ({_H}) WHERE time >= 0),
g AS (SELECT patient, floor((greatest(floor(max(time) / 1000000), 3601) - 1) / 3600)::BIGINT AS last_h
      FROM h GROUP BY 1),
m AS (SELECT d.patient, d.variable,
             greatest(1, floor(d.start / 3600000000))::BIGINT AS f,
             least(g.last_h, floor((d."end" + 7200000000) / 3600000000)::BIGINT) AS l
      FROM ({drugs.HARMONIZED_MEDICATIONS_SQL}) d JOIN g ON d.patient = g.patient
      WHERE d.variable IS NOT NULL)
SELECT DISTINCT patient, unnest(generate_series(f, l)) AS time, variable FROM m WHERE f <= l
"""
