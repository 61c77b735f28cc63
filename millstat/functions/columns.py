"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter tab labels in week order, as Spark's dayofweek numbers them (Sunday = 1).
WEEKDAY_NUMBERS = {"Sun": 1, "Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num0(c) -> Column:
    """A measure with NULL (and NaN) read as 0."""
    c = col(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def safe_div(num, den) -> Column:
    """num / den, NULL unless den > 0."""
    return F.when(col(den) > 0, col(num) / col(den))


def div_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0 or NULL."""
    return F.coalesce(F.when(col(den) != 0, col(num) / col(den)), F.lit(0.0))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero, as a decimal so 2.675 rounds the way it reads."""
    return F.round(col(c).cast("decimal(38,10)"), digits).cast("double")


def round_half_even(c, digits: int) -> Column:
    """Round half to even on the value taken to ten decimal places.

    Taking the decimal first removes binary noise (``19.59 * 61.5`` is
    1204.78500000000008 as a double), so a true decimal tie goes to the even
    digit whatever order the inputs were summed in.
    """
    return F.bround(col(c).cast("decimal(38,10)"), digits).cast("double")


def strip_ws(c) -> Column:
    """Trim all leading and trailing whitespace (``trim`` removes spaces only)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c) -> Column:
    """NULL, empty or whitespace only."""
    return F.coalesce(F.regexp_replace(col(c), r"\s+", "") == "", F.lit(True))


def crew_names(c) -> Column:
    """Comma-separated crew text as an array of trimmed, non-empty names (case kept)."""
    parts = F.transform(F.split(F.coalesce(col(c), F.lit("")), ","), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only capitalises after spaces, so ``mary-ann`` needs this form.
    The lower-cased text is cut into alternating letter and non-letter runs by
    one regular expression; upper-casing the first character of each run is a
    no-op for the non-letter runs.
    """
    runs = F.regexp_extract_all(F.lower(col(c)), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.array_join(cased, "")


def monday_of(c) -> Column:
    """The Monday on or before a date."""
    return F.trunc(col(c), "week")


def weekday_number(label) -> Column:
    """Spark dayofweek number (Sunday = 1) of a three-letter tab label."""
    expr = None
    for name, number in WEEKDAY_NUMBERS.items():
        expr = (F.when(col(label) == name, F.lit(number)) if expr is None
                else expr.when(col(label) == name, F.lit(number)))
    return expr


def tab_date(week_start, week_end, sheet) -> Column:
    """The day in [week_start, week_end] whose weekday is the tab label.

    A range never spans more than seven days, so the match is unique. When the
    range holds no such day, the Monday of week_start's week plus the tab's
    weekday offset is used instead.
    """
    ws, we = col(week_start), col(week_end)
    target = weekday_number(sheet)
    offset = F.pmod(target - F.dayofweek(ws), F.lit(7))
    candidate = F.date_add(ws, offset)
    fallback = F.date_add(monday_of(ws), F.pmod(target - F.lit(2), F.lit(7)))
    return F.when(candidate <= we, candidate).otherwise(fallback)


def weekday_label(c) -> Column:
    """Three-letter English weekday of a date."""
    return F.date_format(col(c), "EEE")


def quality_score(machine_hours, man_hours, output) -> Column:
    """25 for machine hours + 25 for man hours + 40 for output + 10 when the
    machine-hours and output flags agree (measures already NULL-free)."""
    mh = col(machine_hours) > 0
    man = col(man_hours) > 0
    out = col(output) > 0
    return (F.when(mh, 25).otherwise(0) + F.when(man, 25).otherwise(0)
            + F.when(out, 40).otherwise(0) + F.when(mh == out, 10).otherwise(0)).cast("int")


def hours_in_day(c) -> Column:
    """Machine hours that are plausible for one row: within (0, 24]."""
    return (col(c) > 0) & (col(c) <= 24)
