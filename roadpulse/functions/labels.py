"""Display labels used by the reports and dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SPECIFIED = "Not Specified"


def label_missing(col: Column) -> Column:
    """A null county or roadway becomes ``'Not Specified'``, a group apart from the text ``'Unknown'``."""
    return F.coalesce(col, F.lit(NOT_SPECIFIED))


def plain_decimal(col: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value, without an exponent.

    Spark writes doubles the way Java does (``1.0E-4``); the exponent form is expanded here into plain
    digits, keeping at least one digit after the point (``0.0001``, ``12340000.0``).
    """
    text = col.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(text, r"^-?([0-9]+)\.?([0-9]*)E", 0)
    int_part = F.regexp_extract(text, r"^-?([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 1)
    frac_part = F.regexp_extract(text, r"^-?([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 2)
    exponent = F.regexp_extract(text, r"^-?([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 3).cast("int")
    digits = F.regexp_replace(F.concat(int_part, frac_part), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.length(int_part) + exponent  # digits before the decimal point
    n = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    return F.when(mantissa == "", text).otherwise(F.concat(sign, expanded))


def geo_location(lat: Column, lon: Column) -> Column:
    """``"lat,lon"`` in plain decimals; null when either coordinate is null."""
    return F.concat(plain_decimal(lat), F.lit(","), plain_decimal(lon))
