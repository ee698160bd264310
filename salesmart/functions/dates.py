"""Date helpers for the warehouse's ``yyyymmdd`` integer dates.

Sales dates arrive as integers such as ``20240131``.  Every conversion goes
through :func:`yyyymmdd_to_date`, which either fails the job on a value that
is not a real calendar date (``strict=True``) or turns it into NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, numbered from Sunday as 0.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Width that month names are blank-padded to (the longest name, "September").
MONTH_NAME_WIDTH = 9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _yyyymmdd_candidate(c: Column) -> tuple[Column, Column]:
    """(is valid, date) for a ``yyyymmdd`` integer, by integer arithmetic.

    The day is added to the first of the month; the value names a real date
    exactly when that lands in the same month.  No string is parsed.
    """
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    shaped = c.between(10000101, 99991231) & month.between(1, 12) & day.between(1, 31)
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return shaped & (F.month(candidate) == month), candidate


def parsed_yyyymmdd(c) -> Column:
    """The date an 8-digit ``yyyymmdd`` integer names, or NULL if it names none."""
    ok, candidate = _yyyymmdd_candidate(_col(c))
    return F.when(ok, candidate)


def is_valid_yyyymmdd(c) -> Column:
    """True when the integer is an 8-digit ``yyyymmdd`` naming a real date."""
    ok, _ = _yyyymmdd_candidate(_col(c))
    return F.coalesce(ok, F.lit(False))


def yyyymmdd_to_date(c, strict: bool = True) -> Column:
    """Convert a ``yyyymmdd`` integer column to a date.

    NULL stays NULL.  A non-NULL value that is not a valid calendar date
    raises an error when ``strict`` (the job fails, as a bad load should),
    otherwise it becomes NULL.
    """
    c = _col(c)
    ok, candidate = _yyyymmdd_candidate(c)
    if not strict:
        return F.when(ok, candidate)
    return (
        F.when(ok, candidate)
        .when(c.isNull(), F.lit(None).cast("date"))
        .otherwise(F.raise_error(F.concat(F.lit("invalid yyyymmdd date: "), c.cast("string"))))
    )


def date_to_yyyymmdd(d) -> Column:
    """A date written as the integer ``yyyymmdd``."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def day_of_week(d) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(_col(d)) - 1


def day_name(dow) -> Column:
    """English weekday name for a Sunday-based weekday number; NULL stays NULL."""
    dow = _col(dow)
    expr = None
    for number, name in enumerate(DAY_NAMES):
        expr = (F.when(dow == number, name) if expr is None else expr.when(dow == number, name))
    return expr


def month_name(month) -> Column:
    """English month name of a month number, blank-padded to nine characters."""
    month = _col(month)
    return F.rpad(
        F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM"),
        MONTH_NAME_WIDTH,
        " ",
    )


def as_of_column(as_of: _dt.date | str | None) -> Column:
    """The reference date as a literal, or today's date when it is omitted."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def age_years(birth_date, as_of) -> Column:
    """Completed years between a birth date and the reference date.

    Computed as ``(yyyymmdd(as_of) - yyyymmdd(birth)) div 10000``, so a
    29 February birthday is reached on 1 March and a future birth date gives
    a negative age.
    """
    as_of_c = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    diff = date_to_yyyymmdd(as_of_c) - date_to_yyyymmdd(_col(birth_date))
    return F.call_function("div", diff, F.lit(10000)).cast("int")


def days_between(end, start) -> Column:
    """Signed number of days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))
