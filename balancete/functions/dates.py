"""Column expressions for dates, period headers and calendar quarters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_format,
    element_at,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    make_date,
    pmod,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    try_to_date,
    when,
)

# Separates the start and end dates in a period header.
PERIOD_SEPARATOR = "  a  "

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_YEAR_FIRST = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_day_first(text: Column) -> Column:
    """Parse a date such as ``31/03/2023`` or ``1/4/2023``. Return null for other formats and invalid dates."""
    return when(text.rlike(_DAY_FIRST), try_to_date(text, "d/M/yyyy"))


def parse_date_part(timestamp: Column) -> Column:
    """Parse the date part of a timestamp such as ``2023-03-31T00:00:00``. Return null if it is not a valid date."""
    date_str = substring_index(timestamp, "T", 1)
    return when(date_str.rlike(_YEAR_FIRST), try_to_date(date_str, "yyyy-M-d"))


def parse_period(header: Column) -> Column:
    """Parse a period header into a ``start``/``end`` struct, or null if invalid. A single date has a null start."""
    parts = split(translate(header, "\N{NO-BREAK SPACE}", " "), PERIOD_SEPARATOR)
    dates = transform(parts, parse_day_first)

    def to_period(parsed_dates: Column) -> Column:
        period = struct(
            try_element_at(parsed_dates, lit(-2)).alias("start"),
            element_at(parsed_dates, -1).alias("end"),
        )
        return when((size(parsed_dates) <= 2) & forall(parsed_dates, isnotnull), period)

    # Bind the dates to a lambda variable via a single-element array so the header is parsed only once.
    return transform(array(dates), to_period)[0]


def format_period(start: Column, end: Column) -> Column:
    """Format a period as a header string. Inverse of ``parse_period``."""
    return concat_ws(
        PERIOD_SEPARATOR,
        date_format(start, "dd/MM/yyyy"),
        date_format(end, "dd/MM/yyyy"),
    )


def to_quarter_index(date_col: str) -> Column:
    """Convert a date column to a calendar quarter index in which consecutive quarters differ by one."""
    return expr(f"year({date_col}) * 4 + quarter({date_col}) - 1")


def quarter_start_date(quarter_index: Column) -> Column:
    """Return the first day of the quarter for an index produced by ``to_quarter_index``."""
    return make_date(
        floor(quarter_index / 4).cast("int"),
        pmod(quarter_index, lit(4)) * 3 + 1,
        lit(1),
    )


def is_quarter_start(date_col: str) -> Column:
    """Return whether the date is the first day of a calendar quarter."""
    return expr(f"day({date_col}) = 1 AND month({date_col}) % 3 = 1")


def is_quarter_end(date_col: str) -> Column:
    """Return whether the date is the last day of a calendar quarter."""
    return expr(f"{date_col} = last_day({date_col}) AND month({date_col}) % 3 = 0")
