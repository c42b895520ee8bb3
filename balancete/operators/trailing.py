"""Trailing-twelve-month (TTM) values and the indicators derived from them.

Companies file flows cumulatively from the start of their fiscal year, so instead of summing four rows, TTM is

    last full year - prior year to date + current year to date.

Each term is looked up by its exact period, first for a fiscal year that starts in January and then for one that starts
in April.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline

from balancete.metrics import FLOW, METRIC_NAMES, REVENUE, STANDARD_METRICS, Registry
from balancete.operators.formulas import (
    DEFAULT_CONVENTIONS,
    FormulaConventions,
    Ratio,
    with_derived_amounts,
)
from balancete.operators.relational import with_column_evaluated_once
from balancete.operators.series import (
    COMPANY_KEY,
    closing_balance_sql,
    metrics_to_array,
    pivot_metrics_by_period,
    value_at_year_offset_sql,
)
from balancete.sources.tables import TRAILING_MEASURES

HORIZON_MONTHS = 12

# Supported period starts, as month offsets from 1 January of the year in which the period ends.
_START_MONTH_OFFSETS = {
    "since_january": 0,
    "since_april": 3,
    "since_prior_january": -12,
    "since_prior_april": -9,
}

# TTM value of the flow at index ``i``. Only a missing period triggers a fallback, not one with an empty value.
_TRAILING_FLOW = """
    nvl2(january_year[i],
         january_year[i] - nvl(january_to_year_ago[i], since_prior_january[i]),
         april_year[i] - nvl(april_to_year_ago[i], since_prior_april[i]))
    + nvl(since_january[i], if(month(data_fim) > 4, since_april[i], since_prior_april[i]))"""

_RATIOS: dict[str, Ratio] = {
    "roic": ("ebit_after_tax", "capital_investido"),
    "roe": ("group_profit", "patrimonio_liquido"),
    "roa": ("group_profit", "ativo_total"),
    "margem_ebit": ("ebit", "receita_liquida"),
    "margem_liquida": ("group_profit", "receita_liquida"),
    "divida_liquida_ebitda": ("divida_liquida", "ebitda"),
}


def _metrics_at_reporting_dates(
    facts: DataFrame, metrics: Registry, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the n-th metric as ``value_n`` at each end date of the company's revenue periods."""
    flow_indices = [
        index for index, metric in enumerate(metrics) if metric.kind == FLOW
    ]
    balance_indices = [
        index for index, metric in enumerate(metrics) if metric.kind != FLOW
    ]
    revenue_index = [metric.name for metric in metrics].index(REVENUE.name)

    # Pack each period's flows into one array so the number of lookups does not grow with the registry.
    flow_array_sql = f"CAST(array({', '.join(f'value_{index}' for index in flow_indices)}) AS array<double>)"
    aggregates = [
        f"count(value_{revenue_index}) > 0 AS reported",
        *(
            f"{closing_balance_sql(f'value_{index}')} AS value_{index}"
            for index in balance_indices
        ),
        *(
            f"max({flow_array_sql}) FILTER (WHERE data_inicio = add_months(trunc(data_fim, 'year'), {months})) AS {name}"
            for name, months in _START_MONTH_OFFSETS.items()
        ),
    ]
    metrics_by_date = (
        pivot_metrics_by_period(facts, metrics, group_keys)
        .groupBy(*group_keys, "data_fim")
        .agg(*map(expr, aggregates))
    )

    year_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY year(data_fim)"
    prior_year_window = f"({year_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    current_year_window = f"({year_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    ttm_terms = metrics_by_date.selectExpr(
        "*",
        f"{value_at_year_offset_sql('since_january', -1, group_keys)} AS january_to_year_ago",
        f"{value_at_year_offset_sql('since_april', -1, group_keys)} AS april_to_year_ago",
        f"max(if(month(data_fim) = 12 AND day(data_fim) = 31, since_january, NULL)) OVER {prior_year_window} AS january_year",
        f"max(if(month(data_fim) = 3 AND day(data_fim) = 31, since_prior_april, NULL)) OVER {current_year_window} AS april_year",
    )
    trailing_flows = expr(
        f"transform(array_repeat(0, {len(flow_indices)}), (_, i) -> nanvl({_TRAILING_FLOW}, NULL))"
    )
    return with_column_evaluated_once(
        ttm_terms.filter("reported"), "trailing_flows", trailing_flows
    ).selectExpr(
        *group_keys,
        "data_fim",
        *(
            f"trailing_flows[{position}] AS value_{index}"
            for position, index in enumerate(flow_indices)
        ),
        *(f"nanvl(value_{index}, NULL) AS value_{index}" for index in balance_indices),
    )


def metric_values(facts: DataFrame, metrics: Registry = STANDARD_METRICS) -> DataFrame:
    """Return one row per company, reporting date and metric, null where missing. The registry must include revenue."""
    values_sql = (
        f"array({', '.join(f'value_{index}' for index in range(len(metrics)))})"
    )
    unpivoted = _metrics_at_reporting_dates(facts, metrics, COMPANY_KEY).select(
        "id_empresa",
        "data_fim",
        inline(arrays_zip(metrics_to_array(metrics), expr(values_sql))).alias(
            "about", "valor"
        ),
    )
    return unpivoted.select("id_empresa", "data_fim", "about.*", "valor")


def trailing_metrics(
    facts: DataFrame, group_keys: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Return the 14 standard metrics as columns for each reporting date with any. Balances are never forward-filled."""
    metric_exprs = [
        f"value_{index} AS {name}" for index, name in enumerate(METRIC_NAMES)
    ]
    return drop_rows_without_metrics(
        _metrics_at_reporting_dates(facts, STANDARD_METRICS, group_keys).selectExpr(
            *group_keys, "data_fim", *metric_exprs
        )
    )


def drop_rows_without_metrics(metrics: DataFrame) -> DataFrame:
    """Drop rows in which every standard metric is null."""
    return metrics.filter(f"coalesce({', '.join(METRIC_NAMES)}) IS NOT NULL")


def trailing_indicators(
    facts: DataFrame,
    group_keys: Sequence[str] = COMPANY_KEY,
    conventions: FormulaConventions = DEFAULT_CONVENTIONS,
    fill_missing: bool = True,
) -> DataFrame:
    """Apply ``compute_indicators`` to the TTM metrics at each reporting date."""
    return compute_indicators(
        trailing_metrics(facts, group_keys), conventions, fill_missing
    )


def compute_indicators(
    metrics: DataFrame,
    conventions: FormulaConventions = DEFAULT_CONVENTIONS,
    fill_missing: bool = True,
) -> DataFrame:
    """Compute returns, margins, EBITDA and debt from the standard metrics, rounded half-even to four decimal places.

    Missing metrics are treated as 0 unless ``fill_missing`` is False. ``patrimonio_liquido`` is returned excluding
    minority interests, while return on equity divides total group profit by total group equity.
    """
    key_columns = [column for column in metrics.columns if column not in METRIC_NAMES]
    if fill_missing:
        metrics = metrics.selectExpr(
            *key_columns, *(f"nvl({name}, 0d) AS {name}" for name in METRIC_NAMES)
        )
    formulas = {"patrimonio_liquido": "own_equity", **conventions.ratios(_RATIOS)}
    # ``round`` and ``bround`` use decimal arithmetic and break ties differently. Adding 0 normalises -0 to 0.
    rounded_exprs = [
        f"rint({formulas.get(name, name)} * 1e4) / 1e4 + 0d AS {name}"
        for name in TRAILING_MEASURES
    ]
    return with_derived_amounts(metrics, conventions).selectExpr(
        *key_columns, *rounded_exprs
    )


def build_indicator_rows(
    facts: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build indicator table rows from ``trailing_indicators``, timestamped with ``run_time`` (default: now, in UTC)."""
    timestamp = (run_time or datetime.now(UTC)).replace(tzinfo=None).isoformat()
    return trailing_indicators(facts).selectExpr(
        "*",
        f"{HORIZON_MONTHS} AS tempo_analisado",
        f"TIMESTAMP_NTZ '{timestamp}' AS ultima_atualizacao",
    )
