"""Native Spark expressions for the messy text fields of the result sheets.

All parsers are total: malformed text yields null, never an error, even with
ANSI mode on (``try_*`` functions and regex guards instead of plain casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A place is one or more ASCII digits; signs, decimals and spaces disqualify.
_PLAIN_NUMBER = r"\A[0-9]+\z"
# One time component: an integer with an optional sign.
_SIGNED_INT = r"\A[+-]?[0-9]+\z"
# Day of month (one or two digits), month word, four-digit year.
_DATE_SHAPE = r"\A[0-9]{1,2} [A-Za-z]+ [0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(source_file: str | Column = "source_file") -> Column:
    """Season year: the four digits after 'Results' in a sheet name; null otherwise."""
    digits = F.regexp_extract(_col(source_file), r"Results([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def is_plain_number(c: str | Column) -> Column:
    """True when the text is only ASCII digits (at least one); null text gives false."""
    return F.coalesce(_col(c).rlike(_PLAIN_NUMBER), F.lit(False))


def position(rank_raw: str | Column = "rank_raw") -> Column:
    """Finishing place as an int, or null for status codes and malformed ranks."""
    c = _col(rank_raw)
    return F.when(is_plain_number(c), c.try_cast("int"))


def length_km(length_raw: str | Column = "length_raw") -> Column:
    """Kilometres: the text before the first space read as a decimal number."""
    first = F.substring_index(_col(length_raw), " ", 1)
    return F.when(first.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), first.try_cast("double"))


def time_seconds(time_raw: str | Column = "time_raw") -> Column:
    """Seconds from 'h:m:s' or 'm:s' after removing every ',,'; anything else is null."""
    parts = F.split(F.replace(_col(time_raw), F.lit(",,"), F.lit("")), ":")
    n = F.size(parts)
    well_formed = F.forall(parts, lambda p: p.rlike(_SIGNED_INT))
    num = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in (1, 2, 3)]
    three = F.try_add(F.try_add(F.try_multiply(num[0], F.lit(3600)), F.try_multiply(num[1], F.lit(60))), num[2])
    two = F.try_add(F.try_multiply(num[0], F.lit(60)), num[1])
    return (F.when(well_formed & (n == 3), three)
            .when(well_formed & (n == 2), two))


def race_date(date_raw: str | Column = "date_raw") -> Column:
    """Calendar date from 'd MMMM yyyy'; impossible dates and other text give null."""
    c = _col(date_raw)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "d MMMM yyyy"))


def rider_key(fullname: str | Column = "fullname", birthdate: str | Column = "birthdate") -> Column:
    """Lower-case hex MD5 of the raw UTF-8 text fullname + '_' + birthdate.

    ``concat`` (not ``concat_ws``) keeps the key null when either part is null.
    """
    return F.md5(F.concat(_col(fullname), F.lit("_"), _col(birthdate)))


def parse_dict(text: str | Column) -> Column:
    """Single-quoted dictionary text as a string map; malformed text gives null."""
    return F.from_json(_col(text), "map<string,string>", {"allowSingleQuotes": "true"})


def dict_value(parsed_map: Column, key: str, cast: str = "double") -> Column:
    """Integer value stored under ``key`` (exact match); absent or non-integer gives null."""
    raw = F.try_element_at(parsed_map, F.lit(key))
    return F.when(raw.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), F.trim(raw).try_cast("bigint").cast(cast))


def half_precision(c: str | Column) -> Column:
    """Round a double to the nearest IEEE binary16 value, ties to even.

    The quantum of binary16 around x is 2^(e-10) with e the binary exponent of
    |x| clamped at -14 (subnormals).  ``bround`` rounds half to even.  Values
    that round above 65504 overflow to a signed infinity; zero stays zero.
    """
    x = _col(c)
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax))
    # Correct the floating-point log2 estimate at exact powers of two.
    e1 = (F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1)
          .when(F.pow(F.lit(2.0), e0 + 1) <= ax, e0 + 1)
          .otherwise(e0))
    e = F.greatest(e1, F.lit(-14))
    q = F.pow(F.lit(2.0), e - 10)
    rounded = F.bround(x / q, 0) * q
    inf = F.when(x > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x == 0, x)
            .when(F.isnan(x), x)
            .when(F.abs(rounded) > 65504.0, inf)
            .otherwise(rounded))
