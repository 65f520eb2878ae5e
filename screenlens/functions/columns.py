"""Column expressions shared by the cleaning transforms and the queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Means, deviations and roundings are computed from exact
integer or decimal sums so that results do not depend on the order in which
partial aggregates are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlens.sources.schemas import MISSING

ACTOR_CATEGORIES = ("actor", "actress")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or exactly the missing-value marker."""
    c = col(c)
    return c.isNull() | (c == F.lit(MISSING))


def is_present(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(MISSING))


def plain_int(c: str | Column) -> Column:
    """The int value of a plain decimal integer text, else NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def split_list(c: str | Column) -> Column:
    """Comma-joined text to an array in stored order; missing becomes NULL."""
    c = col(c)
    return F.when(is_present(c), F.split(c, ","))


def is_actor(category: str | Column = "category") -> Column:
    return col(category).isin(*ACTOR_CATEGORIES)


def bucket(year: str | Column, width: int) -> Column:
    """The start of the ``width``-year bucket holding ``year``, as int."""
    return (F.floor(col(year) / F.lit(width)) * F.lit(width)).cast("int")


def tenths(rating: str | Column) -> Column:
    """A one-decimal rating as an exact count of tenths."""
    return (col(rating).cast("decimal(3,1)") * F.lit(10)).cast("long")


def exact_mean(c: str | Column) -> Column:
    """Mean as ``double(sum) / count``; the sum of decimals or ints is exact."""
    c = col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def mean_rating(rating: str | Column) -> Column:
    """Mean of one-decimal ratings (aggregate).

    It divides whole tenths, so ratings with equal means always give equal
    doubles and tie in a ranking.
    """
    return F.try_divide(F.sum(tenths(rating)).cast("double"), F.count(col(rating)).cast("double")) / F.lit(10.0)


def whole_variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance of whole numbers from their count, sum and sum of squares.

    The products are taken in 38 digits, far beyond what a long can hold.
    """
    n, total, squares = (c.cast("decimal(19,0)") for c in (n, total, squares))
    return (n * squares - total * total).cast("double") / (n * (n - F.lit(1))).cast("double")


def rating_stddev(rating: str | Column) -> Column:
    """Sample standard deviation of ratings from exact sums of tenths.

    ``sqrt((n * sum(x^2) - sum(x)^2) / (n * (n - 1))) / 10`` with ``x`` in
    tenths; NULL for fewer than two values.
    """
    x = tenths(rating)
    return F.when(F.count(x) > 1, F.sqrt(whole_variance(F.count(x), F.sum(x), F.sum(x * x))) / F.lit(10.0))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def hundredths_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in hundredths, rounded half up, as long.

    Both are non-negative integers: ``floor((200 n + d) / (2 d))``, computed
    with exact integer division.  NULL when the denominator is zero.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    return F.when(d > 0, int_div(F.lit(200) * n + d, F.lit(2) * d))


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, as double."""
    return hundredths_half_up(F.lit(100) * part, whole) / F.lit(100.0)


def mean_rating_hundredths(rating: str | Column) -> Column:
    """Mean rating in hundredths, rounded half up (aggregate)."""
    return hundredths_half_up(F.sum(tenths(rating)), F.count(col(rating)) * F.lit(10))


def two_decimals(hundredths: Column) -> Column:
    """Integer hundredths as text with exactly two decimals: 610 -> '6.10'."""
    h = hundredths.cast("long")
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(h)
    return F.concat(sign, (a / 100).cast("long").cast("string"), F.lit("."), F.lpad((a % 100).cast("string"), 2, "0"))


def shortest_decimal(hundredths: Column) -> Column:
    """Integer hundredths as the shortest decimal text: 50 -> '0.5', 0 -> '0.0'."""
    h = hundredths.cast("long")
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(h)
    frac = F.lpad((a % 100).cast("string"), 2, "0")
    frac = F.when(F.substring(frac, 2, 1) == "0", F.substring(frac, 1, 1)).otherwise(frac)
    return F.concat(sign, (a / 100).cast("long").cast("string"), F.lit("."), frac)
