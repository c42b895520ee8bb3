"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from balancete.operators.relational import with_column_evaluated_once


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, using a much faster path for the common case of only spaces and newlines."""
    has_other_whitespace = greatest(*(text.contains(char) for char in "\t\v\f\r"))
    split_on_spaces = array_remove(split(replace(text, lit("\n"), lit(" ")), " "), "")
    return when(
        has_other_whitespace, regexp_extract_all(text, lit(r"\S+"), 0)
    ).otherwise(split_on_spaces)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it inside higher-order array functions."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def unpack(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    """Replace a struct column with the selected fields, overwriting existing columns of the same name."""
    return (
        df.drop(*fields)
        .select("*", *(col(struct_col)[field].alias(field) for field in fields))
        .drop(struct_col)
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream filters or projections."""
    struct_col = unique_column_name(df, "packed")
    struct_df = with_column_evaluated_once(df, struct_col, struct_expr)
    return unpack(struct_df, struct_col, struct_df.schema[struct_col].dataType.names)
