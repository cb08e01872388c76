"""Column expressions shared by the reports.

Everything here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name", sep: str = " ") -> Column:
    """First and last name joined by ``sep``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def end_date(start: ColumnOrName = "start_date", term: ColumnOrName = "term_months") -> Column:
    """Start plus the term in calendar months, clamped to the month's last day."""
    return F.add_months(_col(start), _col(term))


def month_label(ts: ColumnOrName) -> Column:
    """Calendar month written ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_label(ts: ColumnOrName) -> Column:
    """Calendar day written ``yyyy-MM-dd``."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def quarter_label(day: ColumnOrName) -> Column:
    """Calendar quarter written like ``2024-Q3``; NULL for a NULL date."""
    d = _col(day)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later`` as a bigint (negative if reversed)."""
    return F.datediff(_col(later), _col(earlier)).cast("bigint")


def double_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, dividing once; NULL when ``den`` is 0 or NULL."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def _half_up_units(num: ColumnOrName, den: ColumnOrName, scale: int) -> Column:
    """``round(num / den * scale)`` half away from zero, in exact integers.

    Computed as ``sign * ((2 * |num| * scale + den) div (2 * den))``, with the
    integer division written as ``(a - a % b) / b`` so that it is exact for
    any size of ``den``: no intermediate rounding can move a value across
    a half.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * scale) + d
    b = d * F.lit(2)
    magnitude = ((a - a % b) / b).cast("decimal(38,0)")
    return F.when(d > 0, F.signum(n).cast("decimal(38,0)") * magnitude)


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double."""
    scale = 10 ** places
    return (_half_up_units(num, den, scale) / F.lit(scale)).cast("double")


def percent_text(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num * 100 / den`` rounded half up to two places, written like ``66.67%``."""
    units = _half_up_units(num, den, 10000).cast("decimal(38,0)")
    return F.concat((units / F.lit(100)).cast("decimal(38,2)").cast("string"), F.lit("%"))


def rounded_mean(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half up to ``places`` as a decimal.

    ``total`` is a decimal sum with ``places`` fraction digits; it is scaled
    to integers so the division is exact before the single rounding step.
    """
    scale = 10 ** places
    units = _col(total).cast("decimal(38,2)") * F.lit(scale)
    return (_half_up_units(units, count, 1) / F.lit(scale)).cast(f"decimal(38,{places})")


def ci_equals(c: ColumnOrName, value: str) -> Column:
    """Case-insensitive equality; padding stays significant."""
    return F.lower(_col(c)) == F.lit(value.lower())


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def repayment_status(paid: ColumnOrName, amount: ColumnOrName, end: ColumnOrName, as_of: Column) -> Column:
    """Loan label at ``as_of``; the first rule that holds wins.

    Overdue: ended before ``as_of`` and paid is 0 or below principal.
    Unpaid: paid is 0. Repaid: paid reaches principal. Otherwise Partially
    Paid. A comparison with NULL fails and falls through to the next rule.
    """
    p, a, e = _col(paid), _col(amount), _col(end)
    return (F.when((e < as_of) & ((p == 0) | (p < a)), F.lit("Overdue"))
             .when(p == 0, F.lit("Unpaid"))
             .when(p >= a, F.lit("Repaid"))
             .otherwise(F.lit("Partially Paid")))


def as_date(value) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` string."""
    return F.to_date(F.lit(str(value)))


def as_timestamp(value) -> Column:
    """A timestamp_ntz literal from a ``datetime`` or ``yyyy-MM-dd HH:mm:ss`` string."""
    return F.to_timestamp_ntz(F.lit(str(value)))


def months_before_midnight(as_of, months: int) -> Column:
    """Midnight of ``as_of`` minus ``months`` calendar months, as timestamp_ntz."""
    return F.to_timestamp_ntz(F.add_months(as_date(as_of), -months).cast("string"))
