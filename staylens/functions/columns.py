"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the delivered files use for a missing value: empty, backslash-N,
# NULL and NUL.
NULL_TOKENS = ("", "\\N", "NULL", "NUL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """The text, or NULL when it is one of the null tokens. No trimming."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def parse_flag(c: Column | str) -> Column:
    """'t' is true, 'f' false, a null token NULL; any other text is an error."""
    c = null_token(c)
    return (
        F.when(c == "t", F.lit(True))
        .when(c == "f", F.lit(False))
        .when(c.isNotNull(), _fail("not a t/f flag: ", c).cast("boolean"))
    )


def parse_iso_date(c: Column | str) -> Column:
    """ISO yyyy-MM-dd text to a date; unparseable text fails under ANSI mode."""
    return F.to_date(null_token(c), "yyyy-MM-dd")


def parse_day_month_year(c: Column | str) -> Column:
    """Day/month/year text with one- or two-digit day and month to a date."""
    return F.to_date(null_token(c), "d/M/yyyy")


def cast_integer(c: Column | str) -> Column:
    """Text or a number to bigint, rounding fractions half up (0.8 -> 1, 2.5 -> 3).

    A plain ANSI cast rejects '2.6'; going through decimal(38,0) rounds instead
    and still fails on text that is not a number.
    """
    return _col(c).cast("decimal(38,0)").cast("bigint")


def file_month_label(path: Column | str) -> Column:
    """'MM-YYYY' from a file path ending in MM_YYYY.csv, whatever the folder depth."""
    stem = F.substring_index(F.substring_index(_col(path), "/", -1), ".", 1)
    return F.when(stem.rlike(r"^[0-9]{2}_[0-9]{4}$"), F.translate(stem, "_", "-")).otherwise(
        _fail("file name is not MM_YYYY.csv: ", _col(path)).cast("string")
    )


def month_label_to_date(label: Column | str) -> Column:
    """'MM-YYYY' text to the first day of that month."""
    return F.to_date(_col(label), "MM-yyyy")


def file_month(path: Column | str) -> Column:
    """First day of the month named by a listing file's MM_YYYY name."""
    return month_label_to_date(file_month_label(path))


def strip_prefix(c: Column | str, n: int = 3) -> Column:
    """Drops the first n characters, whatever they are ('LGA10050' -> '10050')."""
    c = _col(c)
    return F.substring(c, n + 1, 1 << 30)


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic bigint key of a tuple of nullable attributes.

    Spark's hash skips NULL inputs, so (9, NULL) and (NULL, 9) would collide;
    hashing the null pattern as well keeps them apart while equal tuples,
    NULL equal to NULL, always get equal keys.
    """
    cs = [_col(c) for c in cols]
    return F.xxhash64(*cs, *[c.isNull() for c in cs])


def stays(availability_30: Column | str = "availability_30") -> Column:
    """Booked nights in the next 30 days: 30 minus the free nights."""
    return F.lit(30) - _col(availability_30)


def estimated_revenue(
    availability_30: Column | str = "availability_30", price: Column | str = "price"
) -> Column:
    """Stays times nightly price; NULL when either is NULL."""
    return stays(availability_30) * _col(price)


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator for integers, rounded half away from zero to `scale` decimals.

    Doubles round ties inconsistently (96 -> 99 listings is exactly 3.125 %),
    so the rounding is done in exact integer arithmetic:
    sign(d) * floor((2*s*|d| + p) / (2*p)) / s with s = 10^scale.
    """
    s = 10**scale
    d = numerator.cast("decimal(38,0)")
    p = denominator.cast("decimal(38,0)")
    top = F.abs(d) * F.lit(2 * s) + p
    bottom = p * F.lit(2)
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return (F.signum(d) * whole).cast("double") / F.lit(float(s))
