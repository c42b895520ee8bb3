"""Data quality audits: reconcile independently computed figures and measure data dropped by label selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, when

from balancete.functions.dates import is_quarter_end, to_quarter_index
from balancete.metrics import FLOW_METRICS, METRIC_NAMES, STANDARD_METRICS
from balancete.operators.periods import (
    period_inputs,
    build_period_view,
    compute_strict_indicators,
)
from balancete.operators.relational import union
from balancete.operators.series import (
    derive_discrete_quarters,
    metrics_to_array,
    metric_series,
    pivot_metrics_by_period,
)
from balancete.operators.store import get_keyed_lines
from balancete.operators.trailing import metric_values, trailing_indicators

_RECONCILED_INDICATORS = [
    "roic",
    "roe",
    "margem_ebit",
    "margem_liquida",
    "ebitda",
    "capital_investido",
]


def audit_trailing_flows(facts: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Compare each quarter-end trailing twelve-month (TTM) flow with the sum of its four discrete quarters."""
    ttm_values = metric_values(facts, FLOW_METRICS).filter(is_quarter_end("data_fim"))
    ttm_window = (
        Window.partitionBy("id_empresa", "metric")
        .orderBy(to_quarter_index("quarter_end"))
        .rangeBetween(-3, 0)
    )
    rolling_sums = derive_discrete_quarters(metric_series(facts, FLOW_METRICS)).select(
        "id_empresa",
        "metric",
        col("quarter_end").alias("data_fim"),
        when(count("*").over(ttm_window) == 4, F.sum("valor").over(ttm_window)).alias(
            "four_quarters"
        ),
    )
    return ttm_values.join(
        rolling_sums, ["id_empresa", "data_fim", "metric"], "left"
    ).selectExpr(
        "id_empresa",
        "data_fim",
        "metric",
        "valor AS ttm",
        "four_quarters",
        f"""CASE WHEN valor IS NULL THEN if(four_quarters IS NULL, 'neither', 'quarters_only')
                 WHEN four_quarters IS NULL THEN 'ttm_only'
                 WHEN abs(valor - four_quarters) <= {tolerance} THEN 'agree'
                 ELSE 'differ' END AS verdict""",
    )


def reconcile_indicator_variants(
    companies: DataFrame, reports: DataFrame, lines: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Compare the trailing, strict and view indicators over full calendar years, where they should match."""
    is_year_end = "month(data_fim) = 12 AND day(data_fim) = 31"
    is_ytd = "data_inicio = trunc(data_fim, 'year')"
    year_end_reports = reports.filter(is_year_end)

    def unpivot_indicators(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot(
            ["id_empresa", "data_fim"], _RECONCILED_INDICATORS, "indicator", "valor"
        )

    variants = {
        "ttm_value": unpivot_indicators(
            trailing_indicators(get_keyed_lines(reports, lines)).filter(is_year_end)
        ),
        "strict_value": compute_strict_indicators(
            period_inputs(year_end_reports, lines)
        )
        .filter(is_ytd)
        .drop("data_inicio"),
        "view_value": unpivot_indicators(
            build_period_view(companies, year_end_reports, lines).filter(is_ytd)
        ),
        "corrected_value": unpivot_indicators(
            build_period_view(
                companies, year_end_reports, lines, corrected=True
            ).filter(is_ytd)
        ),
    }
    tagged = union(
        *(df.withColumn("family", lit(name)) for name, df in variants.items())
    )
    comparison = tagged.groupBy("id_empresa", "data_fim", "indicator").agg(
        expr("bool_or(family = 'ttm_value') AS is_trailing"),
        *(
            expr(f"max(valor) FILTER (WHERE family = '{name}') AS {name}")
            for name in variants
        ),
        expr("int(count(valor)) AS n_values"),
        expr(f"nvl(max(valor) - min(valor) > {tolerance}, false) AS disagree"),
    )
    return comparison.filter("is_trailing").drop("is_trailing")


def compute_metric_coverage(facts: DataFrame) -> DataFrame:
    """Count, per company and metric, the dates filed under any label and those dropped by using one label throughout."""
    stack_args = ", ".join(
        f"'{name}', priority_{i}, filed_{i}, value_{i} IS NOT NULL"
        for i, name in enumerate(METRIC_NAMES)
    )
    counts = (
        pivot_metrics_by_period(facts, STANDARD_METRICS)
        .selectExpr(
            "id_empresa",
            "data_fim",
            f"stack({len(METRIC_NAMES)}, {stack_args}) AS (metric, priority, filed, kept)",
        )
        .filter("filed")
        .groupBy("id_empresa", "metric", "priority", "data_fim")
        .agg(expr("bool_or(kept) AS kept"))
        .groupBy("id_empresa", "metric", "priority")
        .agg(expr("count(*) AS filed"), expr("count_if(kept) AS kept"))
    )
    expected = (
        facts.select("id_empresa")
        .distinct()
        .select("id_empresa", inline(metrics_to_array(STANDARD_METRICS)))
    )
    return expected.join(counts, ["id_empresa", "metric"], "left").selectExpr(
        "id_empresa",
        "metric",
        "priority AS chosen_priority",
        "nvl(filed, 0) AS dates_filed",
        "nvl(kept, 0) AS dates_kept",
        "nvl(filed - kept, 0) AS dates_lost",
    )
