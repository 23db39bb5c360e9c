"""Scalar column helpers: rounding, calendar fields, clipping and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, dp: int = 2) -> Column:
    """Round to ``dp`` decimals the way NumPy does: scale, round half to even, unscale.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal text of
    the value; scaling the binary value first gives the same answer as
    ``numpy.round`` and DuckDB's ``round_even(x * 10^dp, 0) / 10^dp``.
    """
    scale = float(10 ** dp)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_demand(c: Column | str) -> Column:
    """Floor a prediction at zero units; a null stays null (``greatest`` would make it 0)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x, F.lit(0.0)))


def day_of_week(c: Column | str, convention: str = "sunday") -> Column:
    """Day of week: ``sunday`` gives 1 = Sunday .. 7 = Saturday, ``iso`` gives 1 = Monday .. 7 = Sunday."""
    if convention == "sunday":
        return F.dayofweek(_col(c))
    if convention == "iso":
        return F.weekday(_col(c)) + F.lit(1)
    raise ValueError(f"unknown day-of-week convention: {convention!r}")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c))


def format_amount(c: Column | str, dp: int = 0, prefix: str = "", style: str = "western") -> Column:
    """Text with digit grouping, rounded half to even: 1234567 -> '1,234,567'.

    ``style="indian"`` groups the last three digits and then pairs, as Indian
    figures are written: 1234567 -> '12,34,567'.  The value is rounded with
    :func:`round_half_even` first, since ``format_number`` rounds half up.
    """
    rounded = round_half_even(_col(c), dp)
    text = F.format_number(rounded, dp)
    if style == "indian":
        digits = F.regexp_replace(text, ",", "")
        whole = F.regexp_extract(digits, r"^(-?)(\d+)", 2)
        sign = F.regexp_extract(digits, r"^(-?)", 1)
        frac = F.regexp_extract(digits, r"(\.\d+)$", 1)
        grouped = F.regexp_replace(whole, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
        text = F.concat(sign, grouped, frac)
    elif style != "western":
        raise ValueError(f"unknown grouping style {style!r}")
    return F.when(rounded.isNull(), F.lit(None)).otherwise(F.concat(F.lit(prefix), text))


def shortest_decimal(c: Column | str) -> Column:
    """Shortest decimal text of a rounded double, as Python prints it: 5.73, 5.7, 12.0.

    Meant for values already rounded to at most ten decimals.
    """
    x = _col(c)
    text = x.cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")
    return F.when(x.isNull(), F.lit(None)).otherwise(trimmed)


def to_cents(c: Column | str) -> Column:
    """A 2-dp amount as a whole number of hundredths (exact for values already rounded to 2 dp)."""
    return F.rint(_col(c) * F.lit(100.0)).cast("long")


def div_half_even(num: Column, den: Column) -> Column:
    """Integer quotient ``num / den`` rounded half to even, computed exactly on whole numbers."""
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("long")
    twice = r * F.lit(2)
    odd = F.pmod(q, F.lit(2)) == F.lit(1)
    rounded = F.when(twice > den, q + 1).when((twice == den) & odd, q + 1).otherwise(q)
    return F.when(den > 0, rounded)


def mean_2dp(c: Column | str) -> Column:
    """Mean of 2-dp values rounded to 2 dp, halves to even, exactly (an aggregate).

    Summing whole hundredths keeps the mean exact, so a true half-way mean
    rounds the same way on every engine and partitioning.
    """
    x = _col(c)
    return div_half_even(F.sum(to_cents(x)), F.count(x)) / F.lit(100.0)


def money_2dp(cents: Column, price: Column | str) -> Column:
    """``cents / 100 * price`` rounded to 2 dp, halves to even, in exact decimal arithmetic."""
    product = cents.cast("decimal(20,0)") * _col(price).cast("decimal(20,6)")
    return (F.bround(product, 0).cast("double") / F.lit(100.0))
