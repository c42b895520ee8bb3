"""Column expressions for parsing amounts and codes in filings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate, when

_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_DIGITS = r"^[0-9]+\z"


def parse_amount(text: Column) -> Column:
    """Parse a Brazilian-format amount such as ``-1.234,50``. Return 0 for blanks and anything but a plain number."""
    normalized = translate(text, ",.", ".")
    # The regex rejects values that a cast would accept, such as ``1d`` or ``NaN``. Adding 0 normalizes -0 to 0.
    return when(normalized.rlike(_DECIMAL), normalized.cast("double") + 0.0).otherwise(
        0.0
    )


def parse_code(text: Column) -> Column:
    """Parse a regulator code as a long. Return null unless the text is all digits and fits in 64 bits."""
    return when(text.rlike(_DIGITS), text.try_cast("bigint"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return expr(f"CASE WHEN abs({col_name}) < double('Infinity') THEN {col_name} END")
