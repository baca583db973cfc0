"""Pipeline settings with their defaults."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86400 * MICROS_PER_SECOND

# Every CDM date is placed on this epoch plus the time since ICU admission.
CDM_EPOCH = _dt.datetime(2000, 1, 1)


@dataclass(frozen=True)
class Settings:
    """Cohort and cleaning parameters.

    ``preadm_anteriority_days`` is the look-back before ICU admission within
    which readings are kept; ``flat_hr_from_adm`` the cut-off for admission
    height and weight; ``upper_los`` caps the length of stay; with
    ``apply_lower_los`` the pooled stay table keeps only stays of at least
    ``lower_los_days`` (off by default); the remaining flags select the panel
    and stay-table cleaning steps.
    """

    lower_los_days: float = 0.208
    upper_los_days: float = 14.0
    preadm_anteriority_days: float = 12.0
    drug_exposure_hours: float = 2.0
    flat_hr_from_adm: float = 5.0
    ts_forward_fill: bool = True
    ts_fill_median: bool = False
    ts_normalize: bool = False
    ts_clip: bool = True
    flat_fill_median: bool = False
    flat_normalize: bool = False
    flat_clip: bool = True
    n_shards: int = 64
    apply_lower_los: bool = False


DEFAULT = Settings()
