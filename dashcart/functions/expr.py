"""Column expressions shared by every job.

All helpers return pyspark ``Column`` objects built from native functions, so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def trim_ws(c) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(c)


def upper_trim(c) -> Column:
    return F.upper(trim_ws(c))


def lower_trim(c) -> Column:
    return F.lower(trim_ws(c))


def title_case(c) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(trim_ws(c))


def first_upper(c) -> Column:
    """Trim, then upper-case the first character and lower-case the rest ('APP ' -> 'App')."""
    t = trim_ws(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(num, den)


def as_dec(c, scale: int = 6, precision: int = 24) -> Column:
    """Cast to a decimal narrow enough that Spark keeps 14+ fraction digits when dividing by it."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(DecimalType(precision, scale))


def ratio_round(num, den, places: int, scale_by: int = 1) -> Column:
    """Round ``scale_by * num / den`` half up to ``places`` digits, as a double.

    The division runs on narrow decimals, so the quotient keeps at least 14
    fraction digits and the half-up rounding is exact (a double such as 1.005
    would otherwise round down, and a wide decimal would be rounded twice);
    NULL on a zero or NULL divisor.
    """
    n = as_dec(num) if scale_by == 1 else as_dec(as_dec(num) * scale_by)
    q = F.try_divide(n, as_dec(den))
    return F.round(q, places).cast("double")


def pct(num, den, places: int = 2) -> Column:
    """100 * num / den rounded half up to ``places`` digits (a 0-100 percentage)."""
    return ratio_round(num, den, places, 100)


def frac(num, den, places: int = 4) -> Column:
    """num / den rounded half up to ``places`` digits (a 0-1 fraction)."""
    return ratio_round(num, den, places, 1)


def round_money(c) -> Column:
    return F.round(c, 2).cast(MONEY)


def mean_round(col, places: int) -> Column:
    """Mean of a numeric column rounded half up, computed as exact sum / count."""
    c = F.col(col) if isinstance(col, str) else col
    s = as_dec(F.sum(as_dec(c)))
    n = F.count(c)
    return F.round(F.try_divide(s, n.cast(DecimalType(20, 0))), places).cast("double")


def mean_money(col) -> Column:
    """Mean of a money column rounded half up to 2 places, kept as decimal(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return mean_of_sum(F.sum(c), F.count(c))


def mean_of_sum(total, n) -> Column:
    """Mean of money whose sum and count are known, rounded half up to 2 places."""
    return F.round(F.try_divide(as_dec(total, 4), n.cast(DecimalType(20, 0))), 2).cast(MONEY)


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values joined by '-'; a NULL becomes a fixed marker.

    With one argument this is simply md5 of the value (NULL marker when NULL).
    """
    marker = "_dbt_utils_surrogate_key_null_"
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(marker))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def sunday_week(d) -> Column:
    """Week number 0-53 whose weeks start on Sunday: floor((day_of_year + 7 - weekday) / 7), Sunday = 1."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def days_between(later, earlier) -> Column:
    return F.datediff(later, earlier).cast("bigint")
