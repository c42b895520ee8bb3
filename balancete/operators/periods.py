"""Indicators for individual filed periods: strict indicators for analysts and the zero-filled SQL view."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from balancete.metrics import (
    METRIC_NAMES,
    METRICS_BY_NAME,
    STANDARD_METRICS,
    Registry,
    get_metric_labels,
)
from balancete.operators.formulas import (
    DEFAULT_CONVENTIONS,
    FormulaConventions,
    Ratio,
    invested_capital_sql,
    with_derived_amounts,
)
from balancete.operators.series import (
    line_index,
    pivot_lines_by_period,
    filter_by_metric_labels,
)
from balancete.operators.store import (
    has_period,
    get_keyed_lines,
    join_report_lines,
    with_aligned_start,
)
from balancete.sources.tables import VIEW_MEASURES
from balancete.statements import ASSETS, INCOME, PERIOD_KEY

_STRICT_AMOUNTS = {
    "lucro_liquido": "lucro_liquido",
    "capital_investido": "capital_investido",
    "patrimonio_liquido": "own_equity",
    "divida_bruta": "divida_bruta",
    "divida_total_liquida": "divida_liquida",
    "ebit": "ebit",
    "ebitda": "ebitda",
}
_STRICT_RATIOS: dict[str, Ratio] = {
    "roic": ("ebit_after_tax", "capital_investido"),
    "roe": ("group_profit", "(own_equity + participacao_nao_controladora_acionistas)"),
    "roa": ("group_profit", "ativo_total"),
    "divida_liquida_sobre_ebitda": ("divida_liquida", "ebitda"),
    "margem_liquida": ("resultado_liquido", "receita_liquida"),
    "margem_ebit": ("ebit", "receita_liquida"),
}

# Three inputs that the legacy view reads from the wrong statement.
_MISPLACED_INPUTS: Registry = (
    replace(METRICS_BY_NAME["deprec"], name="deprec_in_income", statement=INCOME),
    replace(
        METRICS_BY_NAME["passivo_circulante"],
        name="liabilities_in_assets",
        statement=ASSETS,
    ),
    replace(
        METRICS_BY_NAME["total_emprestimos_e_financiamentos"],
        name="loans_in_assets",
        statement=ASSETS,
    ),
)


def _pivot_aligned_inputs(lines: DataFrame, if_missing: str) -> DataFrame:
    """Pivot the output of ``get_keyed_lines`` to one row per period, using each metric's first label.

    Periods are aligned as in ``align_balances``. ``has_input`` is true if the period has a line for any metric.
    """
    periods = pivot_lines_by_period(
        lines.filter(has_period()), [metric.lines[1] for metric in STANDARD_METRICS]
    )
    aggregations = [
        expr(f"max_by(line_{i}, aligned) FILTER (WHERE line_{i} IS NOT NULL) AS {name}")
        for i, name in enumerate(METRIC_NAMES)
    ]
    inputs = with_aligned_start(periods).groupBy(*PERIOD_KEY).agg(*aggregations)
    return inputs.selectExpr(
        *PERIOD_KEY,
        f"coalesce({', '.join(METRIC_NAMES)}) IS NOT NULL AS has_input",
        *(f"nvl(nanvl({name}, NULL), {if_missing}) AS {name}" for name in METRIC_NAMES),
    )


def _sum_inputs_by_period(lines: DataFrame, metrics: Registry) -> DataFrame:
    """Sum the amounts from ``join_report_lines`` by period for each metric's first label, defaulting to 0."""
    aggregations = [
        expr(f"nvl(sum(valor) FILTER (WHERE line = {i}), 0d) AS {metric.name}")
        for i, metric in enumerate(metrics)
    ]
    indexed_lines = lines.withColumn(
        "line", line_index([metric.lines[1] for metric in metrics])
    )
    return indexed_lines.groupBy(*PERIOD_KEY).agg(*aggregations)


def _metric_lines_with_placeholders(lines: DataFrame) -> DataFrame:
    """Keep metric lines and collapse the rest into blank placeholders, which only record that a report has lines."""
    unmapped_lines = lines.filter(
        col("descricao").isNull()
        | ~col("descricao").isin(get_metric_labels(STANDARD_METRICS))
    )
    placeholders = unmapped_lines.selectExpr(
        "id_relatorio", "nvl2(descricao, '', NULL) AS descricao"
    ).distinct()
    return filter_by_metric_labels(lines).unionByName(
        placeholders, allowMissingColumns=True
    )


def period_inputs(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the 14 metrics as columns for each exact period, using first labels only. Missing metrics are null."""
    inputs = _pivot_aligned_inputs(
        filter_by_metric_labels(get_keyed_lines(reports, lines)), if_missing="NULL"
    )
    return inputs.filter("has_input").drop("has_input")


def compute_strict_indicators(
    inputs: DataFrame, conventions: FormulaConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per ``period_inputs`` row and indicator, omitting indicators with missing inputs."""
    amounts = [
        f"'{name}', {amount}, {amount} IS NOT NULL"
        for name, amount in _STRICT_AMOUNTS.items()
    ]
    ratios = [
        f"'{name}', {conventions.divide(numerator, denominator)}, {numerator} IS NOT NULL AND {denominator} IS NOT NULL"
        for name, (numerator, denominator) in _STRICT_RATIOS.items()
    ]
    stack_sql = f"stack({len(amounts + ratios)}, {', '.join(amounts + ratios)}) AS (indicator, valor, complete)"
    return (
        with_derived_amounts(inputs, conventions)
        .selectExpr(*PERIOD_KEY, stack_sql)
        .filter("complete")
        .drop("complete")
    )


def build_period_report(
    inputs: DataFrame, conventions: FormulaConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Build a wide report of 12 strict indicators for periods with no missing inputs, newest period first."""
    complete_inputs = inputs.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in METRIC_NAMES)
    )
    measures = {**conventions.ratios(_STRICT_RATIOS), **_STRICT_AMOUNTS}
    report = with_derived_amounts(complete_inputs, conventions).selectExpr(
        "id_empresa",
        "date_format(data_inicio, 'yyyy-MM-dd') AS data_inicio",
        "date_format(data_fim, 'yyyy-MM-dd') AS data_fim",
        *(
            f"{formula} AS {name}"
            for name, formula in measures.items()
            if name != "lucro_liquido"
        ),
    )
    return report.orderBy(desc("data_inicio"), desc("data_fim"), "id_empresa")


def build_period_view(
    companies: DataFrame,
    reports: DataFrame,
    lines: DataFrame,
    corrected: bool = False,
    conventions: FormulaConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build a view of 18 measures for every period with at least one line, treating missing accounts as 0.

    By default, this reproduces the legacy view that existing dashboards depend on, including its defects: duplicate
    lines are summed, balances and flows are in separate rows, and four formulas are wrong. Set ``corrected`` to fix
    all of these.
    """
    lines = _metric_lines_with_placeholders(lines)
    divide = conventions.divide
    formulas = {
        "margem_liquida": divide("resultado_liquido", "receita_liquida"),
        "margem_ebit": divide("ebit", "receita_liquida"),
        "caixa_e_equivalentes_de_caixa": "caixa_e_equivalentes",
        "patrimonio_liquido_consolidado": "patrimonio_liquido",
        "patrimonio_liquido": "own_equity",
    }
    if corrected:
        inputs = _pivot_aligned_inputs(get_keyed_lines(reports, lines), if_missing="0d")
        formulas |= {
            "margem_ebitda": divide("ebitda", "receita_liquida"),
            "roic": divide("ebit_after_tax", "capital_investido"),
            "roe": divide("group_profit", "patrimonio_liquido"),
        }
    else:
        inputs = _sum_inputs_by_period(
            join_report_lines(reports, lines), STANDARD_METRICS + _MISPLACED_INPUTS
        )
        formulas |= {
            "ebitda": "ebit + deprec_in_income",
            "margem_ebitda": f"ebit + {divide('deprec_in_income', 'receita_liquida')}",
            "roic": divide(
                "ebit_after_tax",
                invested_capital_sql("liabilities_in_assets", "loans_in_assets"),
            ),
            "roe": divide(
                "group_profit",
                "patrimonio_liquido + participacao_nao_controladora_acionistas",
            ),
        }
    with_company_names = with_derived_amounts(inputs, conventions).join(
        companies.select("id_empresa", "nome_empresa"), "id_empresa"
    )
    measures = [f"{formulas.get(name, name)} AS {name}" for name in VIEW_MEASURES]
    return with_company_names.selectExpr(
        "id_empresa", "nome_empresa", "data_inicio", "data_fim", *measures
    )
