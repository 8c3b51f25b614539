"""Idempotent normalization of region codes, names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epimart.functions.conditions import classify
from epimart.vocabulary import FEMALE, MALE

REGION_CODE_DIGITS = 9


def normalize_label(column: str) -> Column:
    """Trim and uppercase a label for case-insensitive comparison."""
    return F.upper(F.trim(column))


def standard_code(column: str, digits: int = REGION_CODE_DIGITS) -> Column:
    """Extract a code's ASCII digits and restore missing leading zeros. Return null if it has no digits."""
    digits_only = F.regexp_replace(column, "[^0-9]+", "")
    length = F.length(digits_only)
    return F.when(length >= digits, digits_only).when(
        length > 0, F.lpad(digits_only, digits, "0")
    )


def standard_name(column: str) -> Column:
    """Uppercase a region name, collapse spaces and expand `KAB.`. Return null if it is empty."""
    return F.nullif(
        F.regexp_replace(_normalize_text(column), r"^KAB\. ", "KABUPATEN "), F.lit("")
    )


def standard_sex(column: str) -> Column:
    """Map a sex label or its initial to the canonical label. Return null for unrecognized values."""
    label = _normalize_text(column)
    return classify({MALE: label.isin("L", MALE), FEMALE: label.isin("P", FEMALE)})


def area_type(column: str) -> Column:
    """Return URBAN for a city (KOTA), RURAL for a regency (KAB. or KABUPATEN), otherwise UNKNOWN."""
    label = normalize_label(column)
    return classify(
        {"URBAN": label.startswith("KOTA"), "RURAL": label.startswith("KAB")}, "UNKNOWN"
    )


def _normalize_text(column: str) -> Column:
    return F.upper(F.trim(F.regexp_replace(column, "[ \t\N{NO-BREAK SPACE}]+", " ")))
