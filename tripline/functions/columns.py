"""Row-level column expressions for trips.

All are built-in Spark expressions, so they stay inside whole-stage codegen,
and none depends on the session time zone: timestamps are wall-clock
``timestamp_ntz`` values and are never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline import schema


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), folded at planning time."""
    return F.lit(value).cast("timestamp_ntz")


def whole(x: Column | str) -> Column:
    """The nearest whole number of a double, halves away from zero.

    The same number as ``round`` gives, which turns every double into decimal
    text on the way and takes several times as long. ``+ 0.0`` turns a negative
    zero into zero.
    """
    c = _col(x)
    nearest = F.rint(c)  # halves to the even neighbour
    return F.when(F.abs(c - nearest) == 0.5, c + F.signum(c) * 0.5).otherwise(nearest) + F.lit(0.0)


def round2(x: Column | str) -> Column:
    """Round to two decimals, halves away from zero.

    Rounding the value scaled by 100 to a whole number, rather than calling
    ``round(x, 2)``, rounds the double as stored; ``+ 0.0`` turns a negative
    zero into zero so that equal amounts compare and hash equal.
    """
    return whole(_col(x) * 100) / 100 + F.lit(0.0)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end of two wall-clock timestamps, whatever the session zone.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without
    any zone conversion (``timestamp_diff`` would read both in the session
    zone and gain or lose an hour across a daylight-saving change); its
    fields are summed exactly in whole microseconds.
    """
    d = _col(end) - _col(start)
    minutes = (F.extract(F.lit("DAY"), d).cast("long") * 1440 + F.extract(F.lit("HOUR"), d) * 60
               + F.extract(F.lit("MINUTE"), d))
    # Seconds with their fraction are a decimal(8,6); scaled to whole microseconds it stays a compact decimal.
    micros_in_minute = (F.extract(F.lit("SECOND"), d) * 1_000_000).cast("long")
    return minutes * 60_000_000 + micros_in_minute


def duration_mins(start: Column | str, end: Column | str) -> Column:
    """Minutes from start to end, two decimals; zero, negative or NULL are kept."""
    return round2(elapsed_micros(start, end) / 1e6 / 60)


def hour_of_day(ts: Column | str) -> Column:
    """Hour of the wall-clock time, 0-23, as bigint."""
    return F.hour(_col(ts)).cast("long")


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of the wall-clock time."""
    return _col(ts).cast("date")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Monday') of the wall-clock date."""
    names = F.array(*[F.lit(n) for n in schema.WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(calendar_date(ts)))


def month_text(ts: Column | str) -> Column:
    """'YYYY-MM' of the wall-clock time; NULL for NULL."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock timestamp at the start of the hour."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def week_start(date: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _col(date)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def payment_label(code: Column | str) -> Column:
    """Payment label of a payment code; unlisted codes and NULL are 'Unknown'."""
    c = _col(code)
    expr = None
    for value, label in schema.PAYMENT_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(schema.UNKNOWN_PAYMENT)


def time_of_day(hour: Column | str) -> Column:
    """Time-of-day bucket of a pickup hour; other hours and NULL are 'Night'."""
    h = _col(hour)
    expr = None
    for label, lo, hi in schema.TIME_OF_DAY_BUCKETS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(schema.NIGHT)


def tip_pct(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the base fare, two decimals, uncapped.

    0 when the fare is NULL or not positive; NULL when the tip is NULL; NaN
    when the fare is NaN (NaN compares greater than zero).
    """
    t, f = _col(tip), _col(fare)
    return F.when(f > 0, round2(t / f * 100)).otherwise(F.lit(0.0))


def route_key(origin: Column | str, dest: Column | str) -> Column:
    """'<origin>_<dest>' from two zone ids; a NULL id becomes empty text."""
    o = F.coalesce(_col(origin).cast("string"), F.lit(""))
    d = F.coalesce(_col(dest).cast("string"), F.lit(""))
    return F.concat(o, F.lit("_"), d)


def trip_pace(mins: Column | str, miles: Column | str) -> Column:
    """Minutes per mile of one trip, unrounded; NULL for zero distance."""
    m = _col(miles)
    return F.when(m != 0, _col(mins) / m)
