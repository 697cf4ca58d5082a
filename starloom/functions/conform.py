"""Typing of sale text: plain decimals, month/day/year dates, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional '.' followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Month and day of one or two digits, a four-digit year.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _rounded(c: Column, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    Only the digit after the last kept place decides half-away-from-zero
    rounding, so the text is cut to ``scale + 1`` places first; this is exact
    for any number of decimals and never rounds twice.
    """
    dot = F.instr(c, ".")
    cut = F.when(dot > 0, F.substring(c, F.lit(1), dot + scale + 1)).otherwise(c)
    wide = cut.try_cast(f"decimal(38,{scale + 1})")
    return F.when(c.rlike(PLAIN_DECIMAL), F.round(wide, scale))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text as decimal(precision, scale); NULL when the text is
    not a plain decimal or the rounded value does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return _rounded(c, scale).try_cast(f"decimal({precision},{scale})")


def to_whole(c: Column | str, type_name: str = "int") -> Column:
    """Plain decimal text rounded half away from zero to a whole number of
    ``type_name`` ('int' or 'bigint'); NULL outside the type's range."""
    c = F.col(c) if isinstance(c, str) else c
    return _rounded(c, 0).try_cast(type_name)


def parse_mdy_date(c: Column | str) -> Column:
    """month/day/year text as a date; NULL unless it is a real calendar date
    with one- or two-digit month and day and a four-digit year from 0001."""
    c = F.col(c) if isinstance(c, str) else c
    month = F.substring_index(c, "/", 1)
    day = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    year = F.substring_index(c, "/", -1)
    # The shape is checked first, so the ISO text is always yyyy-MM-dd and
    # the cast only has to reject impossible days such as 2/30.
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(MDY_SHAPE) & (year != "0000"), iso.try_cast("date"))


def is_bad_date(c: Column | str) -> Column:
    """True when the cell holds text that is not an accepted date."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & parse_mdy_date(c).isNull()


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Day, month, year, quarter and ISO weekday (Monday 1 .. Sunday 7)."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "day_num": F.dayofmonth(d),
        "month_num": F.month(d),
        "year_num": F.year(d),
        "quarter_num": F.quarter(d),
        "day_of_week_num": F.weekday(d) + 1,
    }
