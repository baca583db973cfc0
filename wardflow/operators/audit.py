"""Data checks: missing values, repeated keys and orphaned foreign keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wardflow.session import run_dir

log = logging.getLogger(__name__)


class AuditError(ValueError):
    """A data check failed; the message names what failed."""


def null_audit(df: DataFrame, required: tuple[str, ...] = (), raise_on_missing: bool = True) -> DataFrame:
    """One row per column with its count of NULL (or NaN) values.

    All counts come from one aggregation pass.  Raises :class:`AuditError`
    if a ``required`` column has a missing value.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    counts = df.agg(*exprs)
    report = counts.unpivot([], [f.name for f in df.schema.fields], "column", "n_null")
    report = report.select("column", F.col("n_null").cast("long"))
    if required:
        bad = report.where(F.col("column").isin(*required) & (F.col("n_null") > 0)).collect()
        if bad and raise_on_missing:
            raise AuditError("missing values in required columns: "
                             + ", ".join(f"{r['column']}={r['n_null']}" for r in bad))
    return report


def reject_rows(bad: DataFrame, what: str) -> None:
    """Write all rows of ``bad`` to the shared folder and raise :class:`AuditError`, if there are any."""
    path = run_dir(bad.sparkSession, "rejected")
    bad.write.parquet(path)
    n = bad.sparkSession.read.schema(bad.schema).parquet(path).count()
    if n:
        log.error("%d %s; all are listed in %s", n, what, path)
        raise AuditError(f"{n} {what}, listed in {path}")


def duplicate_audit(df: DataFrame, key: str, raise_on_duplicates: bool = False) -> DataFrame:
    """Keys occurring more than once, with their count ``n``."""
    report = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if raise_on_duplicates:
        reject_rows(report, f"repeated values of {key}")
    return report


def orphan_count(facts: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> int:
    """Distinct non-NULL ``key`` values of ``facts`` absent from ``parents``."""
    parent_key = parent_key or key
    ids = facts.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    known = parents.select(F.col(parent_key).alias("__k"))
    return ids.join(known, "__k", "left_anti").count()
