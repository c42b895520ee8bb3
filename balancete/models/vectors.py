"""Feature vectors for Spark ML."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def build_feature_array(expressions: Iterable[str]) -> Column:
    """Build the ``signals`` array column from SQL expressions, replacing nulls with 0."""
    return expr(
        f"array({', '.join(f'nvl(double({expression}), 0d)' for expression in expressions)}) AS signals"
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that Spark ML expects, converted from the ``signals`` array."""
    return df.withColumn("features", array_to_vector(col("signals")))
