"""Test the ML queries for holdout accuracy, data leakage and behavior without training data."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from balancete.metrics import METRIC_NAMES
from balancete.models import anomalies, forecast, losses, peers
from balancete.sources.tables import CATALOGUE, FILED_FACTS
from balancete.statements import ASSETS, LIABILITIES
from tests.support import (
    NOON,
    assert_rows,
    make_filed_value,
    make_df,
    fetch_specification_rows,
)


def load_company_profiles(source):
    rows = fetch_specification_rows(
        source, "company_scorecard", ["id_empresa", *peers.PROFILE_COLUMNS]
    )
    return {
        company: np.clip(features, -1, 1)
        for company, *features in rows
        if None not in features
    }


def forecast_error_ratio(pdf):
    errors = {
        name: ((pdf[name] - pdf.actual).abs() / pdf.actual).median()
        for name in ("forecast", "baseline")
    }
    return errors["forecast"] / errors["baseline"]


def test_revenue_forecast_is_robust_to_outliers_and_has_no_lookahead_bias(spark):
    # Synthetic seasonal revenue with steady growth. Some quarters are negative, zero or in the wrong unit.
    rng = random.Random(7)
    quarter_ends = [
        date(year, month, 1) - timedelta(days=1)
        for year in range(2019, 2025)
        for month in (1, 4, 7, 10)
    ]
    rows, expected = [], []
    for company in range(60):
        growth, seasonality = rng.uniform(0.95, 1.08), [
            rng.uniform(0.9, 1.1) for _ in range(4)
        ]
        error_factors = rng.choices(
            [1, -1, 0, 1000], weights=[97, 1, 1, 1], k=len(quarter_ends)
        )
        values = [
            100 * growth**n * seasonality[n % 4] * factor
            for n, factor in enumerate(error_factors)
        ]
        rows += [
            (company, "receita_liquida", end, value)
            for end, value in zip(quarter_ends, values)
        ]
        holdout_indices = [
            n
            for n, end in enumerate(quarter_ends)
            if end.year > 2022 and min(values[n - 4 : n + 1]) > 0
        ]
        expected += [
            (company, quarter_ends[n], values[n], values[n - 4])
            for n in holdout_indices
        ]
    quarters_df = make_df(
        spark, "id_empresa bigint, metric string, quarter_end date, valor double", rows
    )

    forecasts_df = forecast.forecast_revenue(quarters_df, date(2022, 12, 31))
    assert_rows(forecasts_df.drop("forecast"), expected)
    assert forecast_error_ratio(forecasts_df.toPandas()) <= 0.5

    perturbed_df = quarters_df.withColumn(
        "valor", expr("if(quarter_end >= '2023-06-30', valor * 1.2, valor)")
    )
    unaffected_df = forecast.forecast_revenue(perturbed_df, date(2022, 12, 31)).where(
        "quarter_end <= '2023-06-30'"
    )
    assert_rows(
        unaffected_df.drop("actual"),
        forecasts_df.where("quarter_end <= '2023-06-30'").drop("actual").collect(),
    )


def test_loss_model_handles_missing_metrics_and_perfect_separation(spark):
    schema = "id_empresa bigint, data_fim date, " + ", ".join(
        f"{name} double" for name in METRIC_NAMES
    )
    rows = []
    for company, year in itertools.product(range(12), range(2019, 2024)):
        metrics = {
            "lucro_liquido": None if company == 0 else (-1) ** company,
            "receita_liquida": company % 3,
        }
        rows.append((company, date(year, 12, 31), *map(metrics.get, METRIC_NAMES)))
    predictions_df = losses.predict_losses(
        make_df(spark, schema, rows), date(2021, 12, 31)
    )
    assert_rows(
        predictions_df.selectExpr(
            "id_empresa", "had_loss", "probability > 0.5 AS likely"
        ),
        [(company, company % 2 == 1, company % 2 == 1) for company in range(1, 12)],
    )


def test_identical_profiles_share_a_cluster(spark):
    schema = "id_empresa bigint, " + ", ".join(
        f"{column} double" for column in peers.PROFILE_COLUMNS
    )
    clusters_df = peers.cluster_peers(
        make_df(spark, schema, [(company, *[company % 2] * 4) for company in range(5)])
    )
    assert_rows(
        clusters_df.drop("cluster_id"),
        [(company, 3 - company % 2, 0) for company in range(5)],
    )


def test_injected_errors_have_the_highest_anomaly_scores(spark):
    # Synthetic balance sheets, including one in the wrong unit, one unbalanced and one with no recognized line items.
    rng = random.Random(5)
    wrong_unit = (3, date(2016, 12, 31))
    unbalanced = (8, date(2019, 12, 31))
    blank = (99, date(2022, 12, 31))
    facts = [make_filed_value(0, 1, company=99, label="Outros")]
    for company in range(20):
        base_assets = 10 ** rng.uniform(4, 7)
        for end in (date(year, 12, 31) for year in range(2014, 2022)):
            assets = (
                base_assets
                * rng.uniform(0.9, 1.1)
                * (1000 if (company, end) == wrong_unit else 1)
            )
            lines = [
                (ASSETS, "Ativo Total", assets),
                (
                    ASSETS,
                    "Caixa e Equivalentes de Caixa",
                    assets * rng.uniform(0.05, 0.15),
                ),
                (
                    LIABILITIES,
                    "Passivo Total",
                    assets * (1.3 if (company, end) == unbalanced else 1),
                ),
            ]
            for title, label, value in lines:
                facts.append(
                    (
                        len(facts),
                        1,
                        NOON,
                        company,
                        end,
                        title,
                        None,
                        end,
                        None,
                        label,
                        value,
                    )
                )
    catalogue_df = make_df(
        spark,
        CATALOGUE.schema,
        [(company, None, company, None, "Energia") for company in range(10)],
    )

    ranked = (
        anomalies.score_filings(make_df(spark, FILED_FACTS.schema, facts), catalogue_df)
        .orderBy("place")
        .collect()
    )
    assert len(ranked) == 161
    assert all(
        row.place
        == 1 + sum(other.anomaly_score > row.anomaly_score for other in ranked)
        for row in ranked
    )
    extremes = [
        ((row.id_empresa, row.filing_date), row.main_feature)
        for row in (*ranked[:2], ranked[-1])
    ]
    assert extremes == [(wrong_unit, "size"), (unbalanced, "imbalance"), (blank, None)]
