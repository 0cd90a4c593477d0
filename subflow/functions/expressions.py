"""Parsing and rounding rules as Spark column expressions.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation and never send a row through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is a four-digit year, a one- or two-digit month and day, joined by
# either '-' or '/', optionally followed by a space or 'T' and a clock time.
DATE_SHAPE = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})"
    r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"
)
DATE_PART = r"^([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})"

# A plain decimal number: optional sign, digits, optional dot fraction and
# optional exponent.  Comma decimals, currency prefixes and words fail.
NUMBER_SHAPE = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Text to date by the lenient rule; anything else, or an impossible
    calendar day such as 2023-02-30, gives NULL."""
    # One regex pass: the whole-text pattern captures the date part, and a
    # text that does not match extracts '' which casts to NULL.
    text = _col(c)
    ymd = F.translate(F.regexp_extract(F.trim(text), DATE_SHAPE, 1), "/", "-")
    # Nearly all dates read YYYY-MM-DD, which the cast alone tells, without a pattern.
    plain = (
        (F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
    )
    return F.when(plain, text.try_cast("date")).otherwise(ymd.try_cast("date"))


def parse_number(c: Column | str) -> Column:
    """Trimmed plain decimal text to double, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))


def parse_flag(c: Column | str) -> Column:
    """True only for text that lower-cases to exactly 'true'; NULL stays NULL."""
    return F.lower(_col(c)) == F.lit("true")


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    The value is scaled first so that the rounding acts on the double that
    the scaling produces (1.005 becomes 100.49999... cents and rounds to
    1.0), which is how SQL engines that round binary doubles behave.
    """
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)


def pct(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """100 * numerator / denominator, rounded; NULL on a zero denominator."""
    return round_half_away(
        F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator)), digits
    )


# Money is summed as exact decimals with ten fractional digits and returned
# as double: a double sum depends on the order of its terms, which would let
# a value sitting on a half cent round either way from one run to the next.
# Values are held as decimal(28,10) (up to 10^18), so a value times a count
# of up to nine digits still fits Spark's 38 digits without losing scale;
# sums widen to decimal(38,10).
MONEY = "decimal(28,10)"
COUNT = "decimal(9,0)"


def money(c: Column | str) -> Column:
    """A money value as decimal; infinite or out-of-range values are NULL."""
    return _col(c).try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as double (NULL when all are NULL)."""
    return F.sum(money(c)).cast("double")


def money_avg(c: Column | str) -> Column:
    """Exact sum divided by the count of non-NULL values, as double."""
    return F.try_divide(money_sum(c), F.count(_col(c)))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date (NULL stays NULL)."""
    return F.trunc(_col(c), "month")
