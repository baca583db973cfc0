"""Incremental refresh of the harmonized long table.

New readings arrive as files in a landing folder.  A Structured Streaming
query picks them up and, for each micro-batch:

1. writes the batch's raw rows to a folder of their own, replacing what an
   earlier, unfinished run of the same batch left there;
2. finds the stays that got rows, and those whose own row is new, changed or
   gone since the last refresh.  Their shards (stable hash of the stay key)
   are derived again from all raw rows so far, so a reading that came before
   its stay closed is not lost, and repeats are removed across batches;
3. writes these shards as a new version, then one manifest file that says
   which version of each shard is current.

Readers follow the newest manifest.  They see the table before or after a
batch, never between.  The stream's checkpoint records a batch as done only
after its function returns; a run stopped midway repeats the batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.config import DEFAULT, Settings
from wardflow.functions.keys import namespace_id, shard_of
from wardflow.plans import harmonize, mimic4

log = logging.getLogger(__name__)

# Raw columns kept of each feed.
FEEDS = {
    "chart": "stay_id long, charttime timestamp_ntz, itemid long, valuenum double",
    "lab": "hadm_id long, charttime timestamp_ntz, itemid long, valuenum double",
}
MANIFEST = "shard int, at long, version long"


class MeasurementRefresh:
    """Keeps a table under ``store_dir`` equal to the harmonized rows of all input received.

    ``stays``, ``items`` and ``variable_map`` are read again for every batch
    from the given paths or frames, so new stays are picked up.
    """

    def __init__(self, spark: SparkSession, store_dir: str, stays: DataFrame, items: DataFrame,
                 variable_map: DataFrame, settings: Settings = DEFAULT, source: str = mimic4.SOURCE):
        self.spark = spark
        self.store = store_dir
        self.stays = stays
        self.items = items
        self.variable_map = variable_map
        self.settings = settings
        self.source = source

    def _shard(self, stay_id: str = "stay_id") -> Column:
        return shard_of(namespace_id(self.source, F.col(stay_id)), self.settings.n_shards)

    def _raw(self, feed: str) -> DataFrame:
        """All raw rows of ``feed`` received so far."""
        path = f"{self.store}/raw/{feed}"
        self.spark.createDataFrame([], FEEDS[feed]).write.mode("ignore").parquet(f"{path}/batch=-1")
        return self.spark.read.schema(FEEDS[feed]).parquet(path)

    def _current(self) -> tuple[int, dict[int, int]]:
        """The newest version and, for each shard with rows, the version that holds it."""
        path = f"{self.store}/manifests"
        self.spark.createDataFrame([(-1, 0)], "shard int, at long").write.mode("ignore").parquet(f"{path}/version=0")
        rows = self.spark.read.schema(MANIFEST).parquet(path)
        newest = rows.agg(F.max("version")).first()[0]
        return newest, {r.shard: r["at"] for r in rows.where(F.col("version") == newest).collect() if r.shard >= 0}

    def apply_batch(self, feed: str, batch_id: int, batch: DataFrame) -> list[int]:
        """Process one batch of raw rows of ``feed``, which may be empty; returns the shards replaced."""
        if feed not in FEEDS:
            raise ValueError(f"unknown feed {feed!r}")
        path = f"{self.store}/raw/{feed}/batch={batch_id}"
        batch.select(*self.spark.createDataFrame([], FEEDS[feed]).columns).write.mode("overwrite").parquet(path)
        rows = self.spark.read.schema(FEEDS[feed]).parquet(path)
        version, current = self._current()

        stays = self.stays.select(*[c for c in ("stay_id", "hadm_id", "intime", "los") if c in self.stays.columns])
        snapshot = f"{self.store}/stays/version={version + 1}"
        stays.write.mode("overwrite").parquet(snapshot)
        stays = self.spark.read.schema(stays.schema).parquet(snapshot)
        touched = rows.select("stay_id") if feed == "chart" else stays.join(rows, "hadm_id", "left_semi").select("stay_id")
        if version:
            before = self.spark.read.schema(stays.schema).parquet(f"{self.store}/stays/version={version}")
            touched = touched.union(stays.subtract(before).select("stay_id")).union(before.subtract(stays).select("stay_id"))
        shards = sorted(r[0] for r in touched.where("stay_id is not null").select(self._shard()).distinct().collect())

        stays = stays.where(self._shard().isin(*shards))
        chart = mimic4.chart_events(self._raw("chart"), stays, self.items, self.variable_map, self.settings)
        if "hadm_id" in stays.columns:
            chart = chart.unionByName(mimic4.lab_events(self._raw("lab"), stays, self.items, self.variable_map, self.settings))
        harmonized = harmonize.harmonize_measurements(chart, self.variable_map, self.source)
        written = f"{self.store}/table/version={version + 1}"
        (harmonized.withColumn("shard", shard_of(F.col("patient"), self.settings.n_shards)).repartition("shard", "time")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("shard").parquet(written))
        held = self.spark.read.schema("patient string, shard int").parquet(written).select("shard").distinct()
        now = {k: v for k, v in current.items() if k not in shards} | {r.shard: version + 1 for r in held.collect()}
        manifest = self.spark.createDataFrame([(-1, 0), *now.items()], "shard int, at long").coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.store}/manifests/version={version + 1}")
        log.info("batch %s of %s replaced shards %s", batch_id, feed, shards)
        return shards

    def table(self) -> DataFrame:
        """The current harmonized table."""
        _, current = self._current()
        schema = "patient string, time long, variable string, value double"
        if not current:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.store}/table").parquet(
            *[f"{self.store}/table/version={at}/shard={shard}" for shard, at in sorted(current.items())]).select(
            "patient", "time", "variable", "value")

    def run_stream(self, feed: str, landing_dir: str, schema: StructType, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None):
        """Process every file now in ``landing_dir`` and stop (``availableNow``)."""
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing_dir)
        query = (
            stream.writeStream
            .foreachBatch(lambda df, batch_id: self.apply_batch(feed, batch_id, df))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query
