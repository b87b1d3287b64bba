"""Value conversion column functions: markers, numbers, flags and dates.

Every converter returns NULL when its input does not convert; callers decide
whether that is missing (the input was missing) or a failure (it was not). Regular expressions guard each cast, so ANSI mode never
raises and text such as ``1.5d`` or ``2022`` is never read as a number or date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed digits, optionally followed by a point and digits.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# ISO date, optionally with a time, a fraction and the zone designator Z.
ISO_DATE_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?)?\z")
# Month/day/year as written in US records, e.g. 6/14/2019 or 06/14/2019.
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Exact ISO timestamp with fraction and zone Z, e.g. 2022-05-03T00:00:00.000Z.
ISO_TIMESTAMP_FRACTION_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}Z\z"

# Text that loaders treat as missing.
EMPTY_OR_UNKNOWN = ("", "unknown")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_sentinels(c: Column | str, tokens=EMPTY_OR_UNKNOWN, ignore_case: bool = False) -> Column:
    """NULL where the value equals one of ``tokens`` (optionally ignoring case)."""
    col = _col(c)
    if ignore_case:
        hit = F.lower(col).isin([t.lower() for t in tokens])
    else:
        hit = col.isin(list(tokens))
    return F.when(~hit | col.isNull(), col)


def truncate_number_text(c: Column | str, target: str = "bigint") -> Column:
    """Integer part of number text (toward zero) as ``target``; NULL if not a number.

    ``3.0`` gives 3, ``-2.5`` gives -2, ``007`` gives 7. Digits are cast directly,
    never through a double, so long values keep their precision.
    """
    col = _col(c)
    whole = F.regexp_extract(col, r"^([+-]?[0-9]+)", 1)
    return F.when(col.rlike(NUMBER_TEXT), whole.try_cast("decimal(38,0)").try_cast(target))


def truncate_double(c: Column | str, target: str = "bigint") -> Column:
    """A double truncated toward zero as ``target``; NaN and infinities give NULL."""
    col = _col(c)
    finite = ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))
    # A double-to-bigint cast drops the fraction (toward zero); larger doubles have none.
    small = F.abs(col) < F.lit(9e18)
    return (F.when(finite & small, col.try_cast("bigint").cast("decimal(38,0)"))
            .when(finite, col.try_cast("decimal(38,0)")).try_cast(target))


def flag_from_text(c: Column | str, target: str = "decimal(38,6)") -> Column:
    """``True``/``False`` or number text as 1/0 (numbers truncated toward zero)."""
    col = _col(c)
    return (F.when(col == "True", F.lit(1).cast(target))
            .when(col == "False", F.lit(0).cast(target))
            .otherwise(truncate_number_text(col, target)))


def text_to_date(c: Column | str) -> Column:
    """Calendar date of ISO date/timestamp text or M/d/yyyy text, with no zone shift.

    Impossible dates such as February 30 give NULL.
    """
    col = _col(c)
    return (F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
            .when(col.rlike(US_DATE_TEXT), F.try_to_date(col, "M/d/yyyy")))


def parse_iso_date(c: Column | str) -> Column:
    """Date of an exact ISO timestamp with fraction and zone Z; NULL otherwise."""
    col = _col(c)
    return F.when(col.rlike(ISO_TIMESTAMP_FRACTION_TEXT),
                  F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
