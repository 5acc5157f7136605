"""Column expressions shared by the models and reports.

Each function returns a ``Column``, so it stays inside Catalyst and
whole-stage code generation; none is a Python UDF.  Thresholds are defaulted
arguments so a team can move a tier boundary without touching the models.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for a NULL part of a hashed composite key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``-``.

    A NULL part is written as a fixed sentinel first, so ``(1, NULL)`` and
    ``(NULL, 1)`` hash differently (plain ``concat_ws`` would skip NULLs).
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def month_start(date: ColumnOrName) -> Column:
    """First day of the date's month, as a ``date``."""
    return F.trunc(_col(date), "month")


def calendar_year(date: ColumnOrName) -> Column:
    return F.year(_col(date))


def calendar_month(date: ColumnOrName) -> Column:
    return F.month(_col(date))


def day_difference(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Days from ``earlier`` to ``later``; positive when ``later`` is after."""
    return F.datediff(_col(later), _col(earlier))


def ship_delay_days(ship_date: ColumnOrName, commit_date: ColumnOrName) -> Column:
    """Ship date minus commit date in days; positive means shipped late."""
    return day_difference(ship_date, commit_date)


def recency_days(last_date: ColumnOrName, as_of: ColumnOrName | None = None) -> Column:
    """Days from ``last_date`` to ``as_of`` (today when not given)."""
    as_of_col = F.current_date() if as_of is None else _col(as_of)
    return day_difference(as_of_col, last_date)


def decimal_cast(value: ColumnOrName, scale: int = 2, precision: int = 16) -> Column:
    """Fixed-point cast; halves round away from zero."""
    return _col(value).cast(T.DecimalType(precision, scale))


def discounted_amount(price: ColumnOrName, discount: ColumnOrName, scale: int = 2) -> Column:
    """Discount given on a line, as a negative amount rounded to ``scale`` places."""
    return decimal_cast(-(_col(price) * _col(discount)), scale)


def net_price(price: ColumnOrName, discount: ColumnOrName) -> Column:
    """Price after discount, exact (not rounded)."""
    return _col(price) * (F.lit(1) - _col(discount))


def gross_item_price(price: ColumnOrName, discount: ColumnOrName, tax: ColumnOrName) -> Column:
    """Price after discount and with tax, exact (not rounded)."""
    return net_price(price, discount) * (F.lit(1) + _col(tax))


def round_half_up(value: ColumnOrName, places: int) -> Column:
    """Round halves away from zero (``F.round``, not banker's ``F.bround``)."""
    return F.round(_col(value), places)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, giving NULL instead of an error when the divisor is zero."""
    return _col(numerator) / F.nullif(_col(denominator), F.lit(0))


def coalesce_default(value: ColumnOrName, default=0) -> Column:
    return F.coalesce(_col(value), F.lit(default))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0."""
    return safe_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def balance_tier(balance: ColumnOrName, low: int = 0, medium: int = 1000, high: int = 5000) -> Column:
    """Account-balance tier; an unknown balance falls through to ``high``."""
    b = _col(balance)
    return (
        F.when(b < low, "negative")
        .when(b < medium, "low")
        .when(b < high, "medium")
        .otherwise("high")
    )


def shipping_performance(delay_days: ColumnOrName, slightly_late_days: int = 3) -> Column:
    """Shipping class of a line; an unknown delay falls through to ``late``."""
    d = _col(delay_days)
    return (
        F.when(d <= 0, "on_time")
        .when(d <= slightly_late_days, "slightly_late")
        .otherwise("late")
    )


def customer_value_tier(
    lifetime_revenue: ColumnOrName, valuable: int = 100000, high_value: int = 500000
) -> Column:
    """Lifetime-value tier; zero or unknown revenue means ``no_orders``."""
    r = _col(lifetime_revenue)
    return (
        F.when(F.coalesce(r, F.lit(0)) == 0, "no_orders")
        .when(r < valuable, "standard")
        .when(r < high_value, "valuable")
        .otherwise("high_value")
    )


def canonical_code(value: ColumnOrName) -> Column:
    """Coded text tidied for grouping: outer white space removed, upper-cased.

    White space includes Unicode spaces, tabs and line breaks.
    """
    return F.upper(F.regexp_replace(_col(value), r"(?U)^\s+|\s+$", ""))


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true; 0 (not NULL) when there are none."""
    return F.count_if(condition)
