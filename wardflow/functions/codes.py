"""Coded values: unit conversions, coma-scale decoding, flags, ages, bands.

Conversion factors and codes are stated as data so that a caller can pass
other rules for another source database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factors that bring laboratory values of the US databases to common units.
US_LAB_FACTORS = {
    "blood_glucose": 0.0555,
    "calcium": 0.25,
    "magnesium": 0.411,
    "creatinine": 88.4,
    "bilirubine": 17.39,
    "albumin": 10.0,
    "blood_urea_nitrogen": 0.357,
    "phosphate": 0.323,
}


@dataclass(frozen=True)
class UnitRule:
    """``(value + shift) * factor / divisor``, for values above and below the given bounds only."""

    factor: float = 1.0
    shift: float = 0.0
    divisor: float = 1.0
    above: float | None = None
    below: float | None = None

    def apply(self, value: Column) -> Column:
        out = value + F.lit(self.shift) if self.shift else value
        out = out * F.lit(self.factor) if self.factor != 1.0 else out
        out = out / F.lit(self.divisor) if self.divisor != 1.0 else out
        if self.above is not None:
            out = F.when(value > self.above, out).otherwise(value)
        if self.below is not None:
            out = F.when(value < self.below, out).otherwise(value)
        return out


_US_LABS = {variable: UnitRule(factor) for variable, factor in US_LAB_FACTORS.items()}
# Unit rules of each source database by canonical variable; other variables
# are in common units already.  eICU mixes Celsius and Fahrenheit.
UNIT_RULES = {
    "mimic3": {**_US_LABS, "temperature": UnitRule(shift=-32.0, divisor=1.8)},
    "mimic4": {**_US_LABS, "temperature": UnitRule(shift=-32.0, divisor=1.8)},
    "eicu": {**_US_LABS, "temperature": UnitRule(shift=-32.0, divisor=1.8, above=80.0)},
    "amsterdam": {"hemoglobin": UnitRule(1.613), "O2_arterial_saturation": UnitRule(100.0),
                  "tidal_volume_setting": UnitRule(1000.0, below=1.0)},
    "hirid": {"hemoglobin": UnitRule(10.0)},
}

# Dose unit conversions for the US databases: unit -> (factor, new unit).
US_DOSE_RULES = {
    "gm": (1000.0, "mg"),
    "grams": (1000.0, "mg"),
    "mcg": (0.001, "mg"),
    "L": (1000.0, "mL"),
    "mL": (1.0, "mL"),
    "ml": (1.0, "mL"),
    "cc": (1.0, "mL"),
    "uL": (0.001, "mL"),
    "mEq": (1.0, "10*-3.eq"),
    "mEq.": (1.0, "10*-3.eq"),
    "mEQ": (1.0, "10*-3.eq"),
}

# List-coded Glasgow Coma Scale items: itemid -> (component, sign, shift),
# score = sign * valueid + shift.  Motor item 6734 counts down from 7.
GCS_LIST_ITEMS = {
    6732: ("eye", -1, 5), 13077: ("eye", 1, 0), 14470: ("eye", 1, -4),
    16628: ("eye", 1, -4), 19635: ("eye", 1, -4), 19638: ("eye", 1, -8),
    6734: ("motor", -1, 7), 13072: ("motor", 1, 0), 14476: ("motor", 1, -6),
    16634: ("motor", 1, -6), 19636: ("motor", 1, -6), 19639: ("motor", 1, -12),
    6735: ("verbal", -1, 6), 13066: ("verbal", 1, 0), 14482: ("verbal", 1, -5),
    16640: ("verbal", 1, -5), 19637: ("verbal", 1, -5), 19640: ("verbal", 1, -15),
}
# Verbal scores are floored at 1 after decoding.
GCS_VERBAL_FLOOR = 1.0

# Sex codes: male 1, female 0, anything else one half.
SEX_CODES = {"M": 1.0, "F": 0.0}
SEX_UNKNOWN = 0.5
# Discharge or destination text meaning the patient died.
DEATH_LABELS = ("DIED", "Expired", "Overleden", "dead")


def map_literal(mapping: dict) -> Column:
    """A literal map column for a handful of keys."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def convert_measurement(source: str, variable: Column, value: Column, rules: dict = UNIT_RULES) -> Column:
    """A reading of ``source`` in common units, from its canonical variable name.

    Fails on a source without rules.
    """
    if source not in rules:
        raise ValueError(f"no unit rules for source {source!r}")
    out = value
    for name, rule in rules[source].items():
        out = F.when(variable == F.lit(name), rule.apply(value)).otherwise(out)
    return out


def convert_pooled_measurement(source: Column, variable: Column, value: Column, rules: dict = UNIT_RULES) -> Column:
    """Readings of several sources in common units, each by the rules of its own source.

    A row whose source has no rules fails the job.
    """
    out = F.raise_error(F.concat(F.lit("no unit rules for source "), F.coalesce(source, F.lit("NULL")))).cast("double")
    for name in rules:
        out = F.when(source == F.lit(name), convert_measurement(name, variable, value, rules)).otherwise(out)
    return out


def convert_dose(amount: Column, unit: Column, rules: dict = US_DOSE_RULES) -> tuple[Column, Column]:
    """``(dose, unit)`` after conversion; unknown units pass through."""
    factors = map_literal({k: v[0] for k, v in rules.items()})
    targets = map_literal({k: v[1] for k, v in rules.items()})
    factor = F.try_element_at(factors, unit)
    dose = F.when(factor.isNotNull(), amount * factor).otherwise(amount)
    return dose, F.coalesce(F.try_element_at(targets, unit), unit)


def decode_gcs(itemid: Column, valueid: Column, items: dict = GCS_LIST_ITEMS) -> tuple[Column, Column]:
    """``(component, score)`` of a list-coded coma-scale answer.

    Unknown items give NULL for both.
    """
    component = F.try_element_at(map_literal({k: v[0] for k, v in items.items()}), itemid)
    sign = F.try_element_at(map_literal({k: float(v[1]) for k, v in items.items()}), itemid)
    shift = F.try_element_at(map_literal({k: float(v[2]) for k, v in items.items()}), itemid)
    score = sign * valueid.cast("double") + shift
    score = F.when(component == "verbal",
                   F.when(score < GCS_VERBAL_FLOOR, F.lit(GCS_VERBAL_FLOOR)).otherwise(score)
                   ).otherwise(score)
    return component, score


def recode_sex(gender: Column) -> Column:
    """Male 1.0, female 0.0, anything else (NULL included) 0.5."""
    return F.coalesce(F.try_element_at(map_literal(SEX_CODES), gender), F.lit(SEX_UNKNOWN))


def recode_death(text: Column, labels: tuple = DEATH_LABELS) -> Column:
    """1 when the text says the patient died, else 0 (NULL gives 0)."""
    return F.coalesce(text.isin(*labels), F.lit(False)).cast("int")


def derive_age(birth: Column, admission: Column, above: float = 89.0, oldest: float = 90.0) -> Column:
    """Whole years between birth and admission; ages above ``above`` become ``oldest``.

    Years are days * 86400 / 3.154e7, truncated.  Birth dates shifted far
    into the past to hide very old patients give the oldest age too.
    """
    days = F.datediff(F.to_date(admission), F.to_date(birth)).cast("double")
    years = F.floor(days * F.lit(86400.0) / F.lit(3.154e7)).cast("double")
    return F.when(years > F.lit(above), F.lit(oldest)).otherwise(years)


def row_mean(*cols: Column) -> Column:
    """Mean of the non-NULL columns; NULL when all are NULL."""
    values = F.filter(F.array(*[c.cast("double") for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values).cast("double"))


def clamp(value: Column, lo: Column | None, hi: Column | None) -> Column:
    """Clamp to ``[lo, hi]``; a NULL bound does not clamp and NULL stays NULL.

    ``greatest``/``least`` skip NULLs, so ``when`` is used instead.
    """
    out = value
    if lo is not None:
        out = F.when(lo.isNotNull() & (out < lo), lo).otherwise(out)
    if hi is not None:
        out = F.when(hi.isNotNull() & (out > hi), hi).otherwise(out)
    return out


def right_closed_band(value: Column, width: float, low: float, high: float,
                      open_ends: bool, decimals: bool) -> Column:
    """Label of the right-closed bin of ``width`` holding ``value``.

    Edges run from ``low`` to ``high``.  With open ends, values below or above
    the edges fall into ``-inf-low`` and ``high-inf``; without, they get NULL,
    as does a value equal to ``low`` (bins are open on the left).
    """
    upper = F.ceil(value / F.lit(width)) * F.lit(width)
    lower = upper - F.lit(width)

    def fmt(x: Column) -> Column:
        return F.format_string("%.1f", x.cast("double")) if decimals else x.cast("long").cast("string")

    low_txt = f"{low:.1f}" if decimals else str(int(low))
    high_txt = f"{high:.1f}" if decimals else str(int(high))
    inside = (value > F.lit(low)) & (value <= F.lit(high))
    label = F.when(inside, F.concat(fmt(lower), F.lit("-"), fmt(upper)))
    if open_ends:
        label = (
            F.when(value <= F.lit(low), F.lit(f"-inf-{low_txt}"))
            .when(value > F.lit(high), F.lit(f"{high_txt}-inf"))
            .otherwise(label)
        )
    return F.when(value.isNotNull() & ~F.isnan(value), label)
