"""Predict the probability that a company's trailing net income will be negative one year ahead."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from balancete.models.vectors import build_feature_array, with_feature_vector
from balancete.operators.series import value_at_year_offset_sql
from balancete.sources.scratch import materialize

# ``tanh`` is nearly linear for typical ratios and prevents erroneous amounts from dominating the fit.
_NET_MARGIN = "tanh(5 * try_divide(lucro_liquido, abs(receita_liquida)))"
_FEATURE_EXPRESSIONS = (
    "sign(lucro_liquido)",
    _NET_MARGIN,
    f"avg({_NET_MARGIN}) OVER (PARTITION BY id_empresa ORDER BY data_fim ROWS UNBOUNDED PRECEDING)",
    "tanh(5 * try_divide(ebit, abs(receita_liquida)))",
    "tanh(5 * try_divide(lucro_liquido, ativo_total))",
    "tanh(try_divide(total_emprestimos_e_financiamentos + total_emprestimos_e_financiamentos_lp, ativo_total))",
)


def predict_losses(metrics: DataFrame, train_end_date: date) -> DataFrame:
    """Fit a logistic model on ``trailing_metrics`` up to ``train_end_date``; score later dates with known outcomes."""
    outcomes = metrics.select(
        "id_empresa",
        "data_fim",
        "lucro_liquido",
        expr(f"{value_at_year_offset_sql('lucro_liquido', 1)} < 0 AS had_loss"),
        build_feature_array(_FEATURE_EXPRESSIONS),
    ).dropna(subset=["lucro_liquido", "had_loss"])
    examples = with_feature_vector(materialize(outcomes, "loss-examples"))
    training = examples.filter(col("data_fim") <= train_end_date).withColumn(
        "label", expr("double(had_loss)")
    )
    holdout = examples.filter(col("data_fim") > train_end_date)

    n_losses, n_examples = training.selectExpr("count_if(had_loss)", "count(*)").first()
    if 0 < n_losses < n_examples:
        # With so few features, iteratively reweighted least squares needs far fewer data passes than a gradient method.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-2, predictionCol="probability"
        )
        scored = estimator.fit(training).transform(holdout)
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed loss rate.
        scored = holdout.withColumn(
            "probability", lit((n_losses + 1) / (n_examples + 2))
        )
    return scored.select("id_empresa", "data_fim", "had_loss", "probability")
