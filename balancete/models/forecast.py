"""Forecast each company's revenue for the next quarter.

The baseline is seasonal naive: the same quarter of the previous year. A single linear model, pooled across companies,
predicts the log ratio of revenue to that baseline from the intervening quarters and recent year-over-year growth.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from balancete.functions.dates import to_quarter_index
from balancete.metrics import REVENUE
from balancete.models.vectors import build_feature_array, with_feature_vector
from balancete.sources.scratch import materialize

# A log change above this threshold (about 2x) is more likely a wrong unit or amount than real growth.
_PLAUSIBLE_CHANGE = 0.7


def _build_examples(quarters: DataFrame) -> DataFrame:
    """Build an example for each positive-revenue quarter that follows four others, using only lagged features."""

    def lag_sql(lag: int) -> str:
        window_spec = f"PARTITION BY id_empresa ORDER BY quarter RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING"
        return f"max(valor) OVER ({window_spec}) AS lag{lag}"

    def log_change_sql(current: str, previous: str) -> str:
        return f"if(abs(ln({current}) - ln({previous})) < {_PLAUSIBLE_CHANGE}, ln({current}) - ln({previous}), 0d)"

    indexed_quarters = quarters.withColumn("quarter", to_quarter_index("quarter_end"))
    revenue = indexed_quarters.filter(f"metric = '{REVENUE.name}' AND valor > 0")
    lagged = revenue.selectExpr("*", *map(lag_sql, range(1, 9))).dropna(
        subset=["lag1", "lag2", "lag3", "lag4"]
    )
    growth_vs_baseline = [log_change_sql(f"lag{lag}", "lag4") for lag in (1, 2, 3)]
    yoy_growth = [log_change_sql(f"lag{lag}", f"lag{lag + 4}") for lag in (1, 2, 3, 4)]
    return lagged.select(
        "id_empresa",
        "quarter_end",
        col("valor").alias("actual"),
        col("lag4").alias("baseline"),
        expr(
            f"least(greatest(ln(valor) - ln(lag4), -{_PLAUSIBLE_CHANGE}), {_PLAUSIBLE_CHANGE}) AS label"
        ),
        build_feature_array(growth_vs_baseline + yoy_growth),
    )


def forecast_revenue(quarters: DataFrame, train_end_date: date) -> DataFrame:
    """Train on ``derive_discrete_quarters`` output up to ``train_end_date``; forecast later quarters one step ahead."""
    examples = with_feature_vector(
        materialize(_build_examples(quarters), "revenue-examples")
    )
    training = examples.filter(col("quarter_end") <= train_end_date)
    holdout = examples.filter(col("quarter_end") > train_end_date)
    if training.filter("label != 0").isEmpty():
        scored = holdout.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training)
            .transform(holdout)
        )
    forecast = expr("baseline * exp(prediction) AS forecast")
    return scored.select("id_empresa", "quarter_end", "actual", "baseline", forecast)
