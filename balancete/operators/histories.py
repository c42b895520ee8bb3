"""Trailing twelve-month (TTM) values in long format, driven by a metric registry table.

The query plan is the same for any number of metrics. Each company's history of a metric is a map from period to stored
line, used to look up the terms of the TTM formula. ``trailing`` computes the same values faster for the standard
metrics, but supports neither lineage nor custom fiscal calendars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, inline

from balancete.metrics import (
    FLOW,
    INVESTMENTS,
    METRIC_NAMES,
    REVENUE,
    STANDARD_METRICS,
    build_registry_table,
)
from balancete.operators.relational import null_safe_join
from balancete.operators.series import metrics_to_array, filter_by_metric_labels
from balancete.operators.trailing import drop_rows_without_metrics

# The company-by-metric cross join runs as an equi-join on hash buckets. The counts are independent of registry size.
_REGISTRY_BUCKETS = 16
_COMPANY_BUCKETS = 64


def _period_line_sql(start: str, end: str) -> str:
    """Return SQL that looks up the stored line for this exact period in a row's ``history``, or null if absent."""
    return f"history[struct({start} AS start, {end} AS end)]"


_BALANCE_LINE_SQL = _period_line_sql("date(NULL)", "data_fim")
_YEAR_AGO_SQL = "add_months(data_fim, -12)"
_METRIC_VALUE_SQL = f"if(kind = '{FLOW}', A.valor - B.valor + C.valor, balance.valor)"


def build_metric_histories(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Build a ``history`` map per company and metric in ``get_keyed_lines``, using the top-priority label ever filed.

    Periods of stock (point-in-time) metrics have no start date. If several lines share an end date, the one with a null
    start is preferred, then the one with the earliest start.
    """
    labels = registry.selectExpr(
        "metric",
        "kind",
        "tipo_relatorio",
        "posexplode(descricoes) AS (priority, descricao)",
    )
    series_key = ["id_empresa", "metric"]
    line_sql = "struct(id_dado, descricao, data_inicio AS source_start, data_fim AS source_end, valor)"
    periods = (
        null_safe_join(lines, labels, ["tipo_relatorio", "descricao"], "inner")
        .groupBy(*series_key, "kind", "priority", "data_inicio", "data_fim")
        .agg(expr(f"min({line_sql}) AS line"))
        .withColumn(
            "best", expr("min(priority) OVER (PARTITION BY id_empresa, metric)")
        )
        .filter(
            f"priority = best AND (metric != '{INVESTMENTS.name}' OR data_inicio IS NULL)"
        )
        .withColumn(
            "period",
            expr(
                f"struct(if(kind = '{FLOW}', data_inicio, NULL) AS start, data_fim AS end)"
            ),
        )
    )
    deduplicated = periods.groupBy(*series_key, "period").agg(
        expr("min_by(line, struct(data_inicio)) AS line")
    )
    return deduplicated.groupBy(*series_key).agg(
        expr("map_from_entries(collect_list(struct(period, line))) AS history")
    )


def _with_trailing_terms(df: DataFrame) -> DataFrame:
    """Add the lines ``A`` (prior full year), ``B`` (prior year to date), ``C`` (year to date) and ``balance``."""
    january = "trunc(data_fim, 'year')"
    prior_january, prior_april, april = (
        f"add_months({january}, {months})" for months in (-12, -9, 3)
    )
    candidates = {
        "A": (
            _period_line_sql(prior_january, f"date_sub({january}, 1)"),
            _period_line_sql(prior_april, f"date_sub({april}, 1)"),
        ),
        "B": tuple(
            f"if(A IS NULL, NULL, {_period_line_sql('A.source_start', end)})"
            for end in (_YEAR_AGO_SQL, "data_fim")
        ),
        "C": (
            _period_line_sql(january, "data_fim"),
            _period_line_sql(
                f"if(month(data_fim) > 4, {april}, {prior_april})", "data_fim"
            ),
        ),
    }
    for term, (primary, fallback) in candidates.items():
        df = df.selectExpr("*", f"{primary} AS first_{term}")
        df = df.selectExpr("*", f"nvl(first_{term}, {fallback}) AS {term}")
    return df.selectExpr("*", f"{_BALANCE_LINE_SQL} AS balance")


def compute_metric_values(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per company, revenue period end date and registry metric, with a null value where missing."""
    histories = build_metric_histories(lines, registry)
    revenue = build_metric_histories(
        lines, registry.filter(col("metric") == REVENUE.name)
    )
    companies = revenue.selectExpr(
        "id_empresa",
        "array_distinct(map_keys(history).end) AS dates",
        f"int(pmod(xxhash64(id_empresa), {_COMPANY_BUCKETS})) AS company_share",
        f"explode(sequence(0, {_REGISTRY_BUCKETS - 1})) AS registry_share",
    )
    metrics = registry.selectExpr(
        "metric",
        "kind",
        f"int(pmod(xxhash64(metric), {_REGISTRY_BUCKETS})) AS registry_share",
        f"explode(sequence(0, {_COMPANY_BUCKETS - 1})) AS company_share",
    )
    company_metrics = companies.join(
        metrics.hint("merge"), ["company_share", "registry_share"]
    )
    exploded = company_metrics.join(
        histories, ["id_empresa", "metric"], "left"
    ).withColumn("data_fim", explode("dates"))
    return _with_trailing_terms(exploded).selectExpr(
        "id_empresa", "data_fim", "metric", "kind", f"{_METRIC_VALUE_SQL} AS valor"
    )


def _build_standard_histories(lines: DataFrame) -> DataFrame:
    """Return one row per company with the ``histories`` of all standard metrics."""
    histories = build_metric_histories(
        filter_by_metric_labels(lines), build_registry_table(lines.sparkSession)
    )
    return histories.groupBy("id_empresa").agg(
        expr("map_from_entries(collect_list((metric, history))) AS histories")
    )


def _explode_reporting_dates(companies: DataFrame) -> DataFrame:
    """Explode ``_build_standard_histories`` to one ``history`` row per company, revenue period end date and metric."""
    dates = expr(f"explode(array_distinct(map_keys(histories['{REVENUE.name}']).end))")
    exploded = companies.withColumn("data_fim", dates).select(
        "*", inline(metrics_to_array(STANDARD_METRICS))
    )
    return exploded.withColumn("history", expr("histories[metric]"))


def build_indicator_lineage(lines: DataFrame) -> DataFrame:
    """Return the source line, if any, for each term of each standard metric at every date that has indicators."""
    flow_terms = ", ".join(
        f"struct('{term}' AS term, {term} AS line, first_{term} IS NULL AS late)"
        for term in "ABC"
    )
    stock_term = "struct('balance' AS term, balance AS line, false AS late)"
    lineage = _with_trailing_terms(
        _explode_reporting_dates(_build_standard_histories(lines))
    ).selectExpr(
        "id_empresa",
        "data_fim",
        "metric",
        f"{_METRIC_VALUE_SQL} AS result",
        f"if(kind = '{FLOW}', array({flow_terms}), array({stock_term})) AS terms",
    )
    with_counts = lineage.withColumn(
        "known", expr("count(result) OVER (PARTITION BY id_empresa, data_fim)")
    )
    terms = with_counts.filter("known > 0").selectExpr(
        "id_empresa", "data_fim", "metric", "inline(terms)"
    )
    return terms.selectExpr(
        "* EXCEPT (line, late)", "line.*", "nvl2(line, late, NULL) AS fallback"
    )


def compute_fiscal_calendar_metrics(
    lines: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Compute the standard metrics in wide format. Flows use each company's ``start_month``, with no fallback calendar.

    At fiscal year end the TTM flow equals the full-year value, so no prior-year data is needed.
    """
    start = "fiscal_year_start"
    prior_start = "add_months(fiscal_year_start, -12)"
    year_to_date = f"{_period_line_sql(start, 'data_fim')}.valor"
    prior_year_remainder = f"{_period_line_sql(prior_start, f'date_sub({start}, 1)')}.valor - {_period_line_sql(prior_start, _YEAR_AGO_SQL)}.valor"
    value_sql = f"""
        CASE WHEN kind != '{FLOW}' THEN {_BALANCE_LINE_SQL}.valor
             WHEN {start} IS NULL THEN NULL
             WHEN data_fim = date_sub(add_months({start}, 12), 1) THEN {year_to_date}
             ELSE {prior_year_remainder} + {year_to_date} END"""
    companies = _build_standard_histories(lines).join(calendars, "id_empresa", "left")
    year_start = expr(
        "add_months(trunc(data_fim, 'month'), -pmod(month(data_fim) - start_month, 12))"
    )
    values = (
        _explode_reporting_dates(companies)
        .withColumn(start, year_start)
        .withColumn("valor", expr(value_sql))
    )
    columns = (
        expr(f"max(valor) FILTER (WHERE metric = '{name}') AS {name}")
        for name in METRIC_NAMES
    )
    return drop_rows_without_metrics(
        values.groupBy("id_empresa", "data_fim", start).agg(*columns)
    )
