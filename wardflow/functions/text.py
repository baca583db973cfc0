"""Small text parsers, written with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or NaN / inf.
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$|^(?i:[+-]?(?:nan|inf|infinity))$"
_INTEGER = r"^[+-]?[0-9]+$"

# Characters that separate words in drug labels before alias matching.
DRUG_LABEL_SEPARATORS = "/,-.():"

# Infusion rate units accepted after a drug name written as ``name (unit)``.
INFUSION_UNITS = (
    "ml/hr", "mcg/kg/min", "units/hr", "mg/hr", "mcg/min", "mcg/hr", "mcg/kg/hr",
    "mg/min", "units/min", "ml", "units/kg/hr", "mg/kg/min", "mg/kg/hr", "nanograms/kg/min",
)


def parse_double(text: Column) -> Column:
    """Text to double when it is a plain number, else NULL (never raises)."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def is_integer_text(text: Column) -> Column:
    """True when the text is a whole number such as ``12`` or ``-3``."""
    return F.coalesce(text.rlike(_INTEGER), F.lit(False))


def split_dosage(dosage: Column) -> tuple[Column, Column]:
    """Free-text dosage to ``(dose, unit)``.

    Tokens are separated by single spaces.  The first token without commas is
    the dose; the second is the unit unless it is a whole number.  Further
    tokens are ignored.  ``'1,000 mg'`` gives ``(1000.0, 'mg')``.
    """
    tokens = F.split(dosage, " ")
    first = F.regexp_replace(F.get(tokens, 0), ",", "")
    second = F.get(tokens, 1)
    dose = parse_double(first)
    unit = F.when(~is_integer_text(second), second)
    return dose, unit


def extract_infusion_unit(drugname: Column) -> Column:
    """Rate unit of a name like ``Propofol (mcg/kg/min)``, else NULL.

    The text after the first ``(`` up to the next ``(`` or the end, without
    ``)``, trimmed of spaces, if it is one of :data:`INFUSION_UNITS`.
    """
    inner = F.get(F.split(drugname, r"\("), 1)
    cleaned = F.trim(F.regexp_replace(inner, r"\)", ""))
    return F.when(cleaned.isin(*INFUSION_UNITS), cleaned)


def strip_first_percent(text: Column) -> Column:
    """Remove the first ``%`` sign of a value before it is parsed."""
    return F.regexp_replace(text, "^([^%]*)%", "$1")


def blank_to_null(text: Column) -> Column:
    """A unit made of one space means no unit."""
    return F.when(text != F.lit(" "), text)


def normalize_drug_label(label: Column) -> Column:
    """Lower-case a label, turn separators into spaces and pad both ends.

    Runs of spaces are kept, so ``'a(b)'`` becomes ``' a b  '``.
    """
    spaced = F.translate(F.lower(label), DRUG_LABEL_SEPARATORS, " " * len(DRUG_LABEL_SEPARATORS))
    return F.concat(F.lit(" "), spaced, F.lit(" "))


def band_to_number(band: Column) -> Column:
    """First number of a band such as ``60-69``, ``80+`` or ``59-``."""
    first = F.regexp_extract(band, r"^[\s+-]*([^\s+-]+)", 1)
    return parse_double(first)
