"""Company-level financial statement analysis: growth rates, DuPont decomposition, common-size ratios and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from balancete.functions.dates import is_quarter_end, to_quarter_index
from balancete.metrics import REVENUE, TOTAL_ASSETS
from balancete.operators.companies import with_segment
from balancete.operators.relational import latest_per_key, null_safe_join
from balancete.operators.series import is_primary_line, value_at_year_offset_sql
from balancete.operators.store import is_balance_sheet
from balancete.sources.scratch import materialize
from balancete.statements import FACT_KEY, INCOME, PERIOD_KEY

# Trailing indicators are zero-filled, so a row is only meaningful if it has both revenue and assets.
IS_OPERATING = "receita_liquida > 0 AND ativo_total > 0"

_SCORECARD_MEASURES = (
    "receita_liquida",
    "ebitda",
    "margem_ebit",
    "margem_liquida",
    "roic",
    "roe",
    "roa",
    "divida_liquida_ebitda",
)
_GROWTH_RATES = {
    "revenue_growth": "receita_liquida",
    "ebit_growth": "ebit",
    "profit_growth": "lucro_liquido",
}


def get_latest_indicators(indicators: DataFrame) -> DataFrame:
    """Return each company's latest ``trailing_indicators`` row with positive revenue and assets."""
    return latest_per_key(indicators.filter(IS_OPERATING), ["id_empresa"], ["data_fim"])


def build_scorecard(
    companies: DataFrame, catalogue: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return one row per stored company with its segment and latest indicators, if any."""
    scorecard = with_segment(companies, catalogue).join(
        get_latest_indicators(indicators), "id_empresa", "left"
    )
    return scorecard.selectExpr(
        "id_empresa",
        "nome_empresa",
        "ticker",
        "segmento",
        "data_fim",
        *_SCORECARD_MEASURES,
    )


def compute_growth_rates(metrics: DataFrame) -> DataFrame:
    """Compute year-over-year growth and three-year revenue CAGR from ``trailing_metrics``, using exact year offsets."""
    with_bases = metrics.selectExpr(
        "*",
        *(
            f"{value_at_year_offset_sql(name, -1)} AS base_{name}"
            for name in _GROWTH_RATES.values()
        ),
        f"{value_at_year_offset_sql('receita_liquida', -3)} AS old_revenue",
    )
    return with_bases.selectExpr(
        "id_empresa",
        "data_fim",
        *(
            f"try_divide({name} - base_{name}, abs(base_{name})) AS {rate}"
            for rate, name in _GROWTH_RATES.items()
        ),
        "if(receita_liquida > 0 AND old_revenue > 0, cbrt(receita_liquida / old_revenue) - 1, NULL) AS revenue_cagr_3y",
    )


def decompose_roe(metrics: DataFrame) -> DataFrame:
    """Decompose ROE into net margin, asset turnover and leverage (DuPont analysis) from ``trailing_metrics``."""
    valid_metrics = metrics.filter(
        f"{IS_OPERATING} AND patrimonio_liquido > 0 AND lucro_liquido IS NOT NULL"
    )
    return valid_metrics.withColumn(
        "profit", expr("lucro_liquido + nvl(participacao_nao_controladora, 0d)")
    ).selectExpr(
        "id_empresa",
        "data_fim",
        "profit / receita_liquida AS net_margin",
        "receita_liquida / ativo_total AS asset_turnover",
        "ativo_total / patrimonio_liquido AS leverage",
        "profit / patrimonio_liquido AS roe",
    )


def find_quality_streaks(
    indicators: DataFrame,
    min_roic: float = 0.10,
    max_debt_to_ebitda: float = 3.0,
    min_quarters: int = 4,
) -> DataFrame:
    """Find runs of consecutive quarters in which a company met the ROIC and net debt to EBITDA thresholds."""
    qualifying = indicators.filter(is_quarter_end("data_fim")).filter(
        f"capital_investido > 0 AND ebitda > 0 AND roic >= {min_roic} AND divida_liquida_ebitda <= {max_debt_to_ebitda}"
    )
    # Gaps and islands: quarter index minus row number is constant across consecutive quarters, so it identifies the run.
    run_id = to_quarter_index("data_fim") - row_number().over(
        Window.partitionBy("id_empresa").orderBy("data_fim")
    )
    streaks = (
        qualifying.withColumn("run", run_id)
        .groupBy("id_empresa", "run")
        .agg(
            expr("min(data_fim) AS first_date"),
            expr("max(data_fim) AS last_date"),
            expr("int(count(*)) AS n_quarters"),
            expr("avg(roic) AS mean_roic"),
        )
    )
    return streaks.filter(f"n_quarters >= {min_quarters}").drop("run")


def compute_common_size_ratios(facts: DataFrame) -> DataFrame:
    """Express balance sheet lines as a fraction of total assets and income statement lines as a fraction of revenue."""
    lines = facts.withColumn("is_balance", is_balance_sheet()).filter(
        f"is_balance OR tipo_relatorio = '{INCOME}'"
    )
    join_keys = [*PERIOD_KEY, "is_balance"]
    bases = lines.filter(
        is_primary_line(TOTAL_ASSETS) | is_primary_line(REVENUE)
    ).selectExpr(*join_keys, "valor AS base_valor")
    return null_safe_join(lines, materialize(bases, "bases"), join_keys).selectExpr(
        *FACT_KEY, "valor", "base_valor", "try_divide(valor, base_valor) AS fraction"
    )


def compute_yoy_line_changes(facts: DataFrame) -> DataFrame:
    """Compute each fact's absolute and relative change from the same line and period exactly one year earlier."""
    # Match the same calendar period across years. A period starting on 29 February is compared with one starting on
    # 28 February of the prior year, but never the reverse.
    period_keys = [
        "month(data_inicio)",
        "day(add_months(data_inicio, -12))",
        "year(data_fim) - year(data_inicio)",
    ]
    value_sql = "if(month(data_inicio) = 2 AND day(data_inicio) = 29, NULL, valor)"
    prior_sql = value_at_year_offset_sql(
        value_sql, -1, by=["id_empresa", "tipo_relatorio", "descricao", *period_keys]
    )
    return facts.withColumn("prior_valor", expr(prior_sql)).selectExpr(
        *FACT_KEY,
        "valor",
        "prior_valor",
        "valor - prior_valor AS abs_change",
        "try_divide(valor - prior_valor, abs(prior_valor)) AS rel_change",
    )
