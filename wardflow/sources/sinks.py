"""Writing tables: overwrite, partitioned, and sharded by stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.keys import shard_of
from wardflow.session import run_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", compression: str | None = None) -> str:
    """Write ``df`` as Parquet; with ``partition_by`` only the written partitions
    are replaced (dynamic partition overwrite).  ``compression`` names a codec
    other than the session's."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared output folder and read it back.

    The returned frame starts from the written table, which cuts the lineage
    of long plans and survives the loss of executors.
    """
    path = run_dir(spark, name)
    write_parquet(df, path, partition_by, compression=compression)
    out = spark.read.parquet(path)
    return out.select(*df.columns) if partition_by else out


def write_by_stay(df: DataFrame, path: str, key: str = "stay_id", order: str = "time",
                  n_shards: int = 64, n_files: int | None = None) -> str:
    """Write rows into ``shard=k`` folders so that no stay is split across shards.

    Rows are range-partitioned on ``(shard, key, order)``: a very large stay
    is spread over several files of its shard, and every file is sorted by
    key, then time.
    """
    spark = df.sparkSession
    parts = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = df.withColumn("shard", shard_of(F.col(key), n_shards))
    (sharded.repartitionByRange(parts, "shard", key, order)
     .sortWithinPartitions("shard", key, order)
     .write.mode("overwrite").partitionBy("shard").parquet(path))
    return path
