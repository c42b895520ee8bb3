"""Build one time series per company and metric from facts.

Functions here and in ``trailing`` that accept facts also accept the output of the store's ``get_keyed_lines``. That is
cheaper: lines are then deduplicated in the same aggregation that pivots the metrics, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline

from balancete.functions.dates import is_quarter_end, is_quarter_start, to_quarter_index
from balancete.functions.documents import typed_literal
from balancete.metrics import (
    FLOW,
    INVESTMENTS,
    STANDARD_METRICS,
    Line,
    Metric,
    Registry,
    get_metric_labels,
)
from balancete.operators.relational import earliest_per_key
from balancete.operators.store import FIRST_VALUE
from balancete.statements import PERIOD_KEY

COMPANY_KEY = ("id_empresa",)


def is_primary_line(metric: Metric) -> Column:
    """Return whether a fact matches the metric's statement and first label."""
    return (col("descricao") == metric.labels[0]) & (
        col("tipo_relatorio") == metric.statement
    )


def filter_by_metric_labels(
    facts: DataFrame, metrics: Registry = STANDARD_METRICS
) -> DataFrame:
    """Keep facts whose label is used by a metric. Labels are literals, so the filter is pushed down to Parquet."""
    return facts.filter(col("descricao").isin(get_metric_labels(metrics)))


def line_index(lines: Sequence[Line]) -> Column:
    """Return the index of a fact's statement and label in ``lines``, or null if not listed."""
    indexes: dict[str, dict[str, int]] = {}
    for index, (statement, label) in enumerate(lines):
        indexes.setdefault(statement, {})[label] = index
    return typed_literal(indexes, "map<string, map<string, int>>")[
        col("tipo_relatorio")
    ][col("descricao")]


def metrics_to_array(metrics: Registry) -> Column:
    """Convert the registry to an array of structs with ``metric`` and ``kind``."""
    entries = [{"metric": metric.name, "kind": metric.kind} for metric in metrics]
    return typed_literal(entries, "array<struct<metric: string, kind: string>>")


def value_at_year_offset_sql(
    column: str, years: int, by: Sequence[str] = COMPANY_KEY
) -> str:
    """Build SQL for a column's value exactly ``years`` years after ``data_fim``, or before it if negative.

    The value is null if there is no such row. 29 February maps to 28 February in non-leap years.
    """
    offset = f"INTERVAL {abs(years)} YEAR {'FOLLOWING' if years > 0 else 'PRECEDING'}"
    return f"max({column}) OVER (PARTITION BY {', '.join(by)} ORDER BY data_fim RANGE BETWEEN {offset} AND {offset})"


def match_metric_facts(
    facts: DataFrame,
    metrics: Registry = STANDARD_METRICS,
    by: Sequence[str] = COMPANY_KEY,
) -> DataFrame:
    """Return the facts that exactly match a metric's statement and one of its labels, with the label's ``priority``."""
    metric_lookup: dict[str, dict[str, list[dict]]] = {}
    for metric in metrics:
        for priority, (statement, label) in metric.lines.items():
            entry = {"metric": metric.name, "priority": priority, "kind": metric.kind}
            metric_lookup.setdefault(statement, {}).setdefault(label, []).append(entry)
    registry = typed_literal(
        metric_lookup,
        "map<string, map<string, array<struct<metric: string, priority: int, kind: string>>>>",
    )
    matches = inline(registry[col("tipo_relatorio")][col("descricao")])
    matched = filter_by_metric_labels(facts, metrics).select("*", matches)
    return matched.selectExpr(
        *by, "metric", "priority", "data_inicio", "data_fim", "kind", "valor"
    )


def pivot_lines_by_period(
    facts: DataFrame, lines: Sequence[Line], by: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Pivot facts to one row per company and period, with the value of the n-th listed line in column ``line_n``.

    Null means that the line is absent. A line filed without a value is NaN, which counts as present in ``coalesce``
    and propagates through arithmetic like null; callers convert it back to null with ``nanvl``.
    """
    indexed = facts.withColumns(
        {"line": line_index(lines), "valor": expr("nvl(valor, double('NaN'))")}
    )
    agg_sql = FIRST_VALUE if "id_dado" in facts.columns else "max(valor)"
    columns = [
        expr(f"{agg_sql} FILTER (WHERE line = {index}) AS line_{index}")
        for index in range(len(lines))
    ]
    period_key = [*by, "data_inicio", "data_fim"]
    return (
        indexed.groupBy(*period_key).agg(*columns)
        if columns
        else facts.select(*period_key).distinct()
    )


def pivot_metrics_by_period(
    facts: DataFrame, metrics: Registry, by: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Extend ``pivot_lines_by_period`` with the n-th metric in ``value_n`` and its label's priority in ``priority_n``.

    The most preferred label that a company ever filed is used for its whole history, with no fallback to other labels
    for gaps. Financial investments count only when stored without a start date. ``filed_n`` flags whether the period
    has any of the metric's labels.

    ``by`` is the time series key, for callers that keep several series per company. The result is partitioned by it,
    so downstream calculations need no further shuffle. Each company is aggregated to one row per period before the
    repartition, so partitions are not skewed however many lines and reloads it has.
    """
    lines = sorted({line for metric in metrics for line in metric.lines.values()})
    priority_exprs, value_exprs = [], []
    for index, metric in enumerate(metrics):
        columns = {
            priority: f"line_{lines.index(line)}"
            for priority, line in metric.lines.items()
        }
        period_priority = _case_when_sql(
            {f"{column} IS NOT NULL": priority for priority, column in columns.items()},
            "int",
        )
        series_priority = (
            f"min({period_priority}) OVER (PARTITION BY {', '.join(by)})"
            if len(columns) > 1
            else period_priority
        )
        branches = {
            f"priority_{index} = {priority}": column
            for priority, column in columns.items()
        }
        value_sql = _case_when_sql(branches, "double")
        if metric.name == INVESTMENTS.name:
            value_sql = f"if(data_inicio IS NULL, {value_sql}, NULL)"
        priority_exprs += [
            f"{series_priority} AS priority_{index}",
            f"{period_priority} IS NOT NULL AS filed_{index}",
        ]
        value_exprs.append(f"{value_sql} AS value_{index}")
    periods = pivot_lines_by_period(
        filter_by_metric_labels(facts, metrics), lines, by
    ).repartition(*by)
    return periods.selectExpr("*", *priority_exprs).selectExpr("*", *value_exprs)


def _case_when_sql(branches: Mapping[str, object], data_type: str) -> str:
    """Build a SQL CASE expression that returns the result of the first true condition, or null."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {cases} END" if cases else f"CAST(NULL AS {data_type})"


def closing_balance_sql(column: str) -> str:
    """Build SQL that picks a stock metric's value for one end date, preferring a null start date, then the earliest."""
    return f"min_by({column}, nvl(unix_date(data_inicio), double('-Infinity'))) FILTER (WHERE {column} IS NOT NULL)"


def metric_series(facts: DataFrame, metrics: Registry = STANDARD_METRICS) -> DataFrame:
    """Unpivot ``pivot_metrics_by_period`` to one row per company, metric and period.

    Stock metrics have one row per date and a null start date.
    """
    stack_args = ", ".join(
        f"{index}, priority_{index}, value_{index}" for index in range(len(metrics))
    )
    unpivoted = (
        pivot_metrics_by_period(facts, metrics)
        .selectExpr(
            *PERIOD_KEY,
            f"stack({len(metrics)}, {stack_args}) AS (number, priority, valor)",
        )
        .filter("valor IS NOT NULL")
        .withColumn("about", metrics_to_array(metrics)[col("number")])
        .selectExpr(
            "*", "about.*", f"if(about.kind = '{FLOW}', data_inicio, NULL) AS start"
        )
    )
    return (
        unpivoted.groupBy(
            "id_empresa", "metric", "start", "data_fim", "kind", "priority"
        )
        .agg(expr(f"nanvl({closing_balance_sql('valor')}, NULL) AS valor"))
        .withColumnRenamed("start", "data_inicio")
    )


def derive_discrete_quarters(series: DataFrame) -> DataFrame:
    """Return flows per calendar quarter: as ``reported``, or else ``derived`` from two cumulative periods.

    Fourth quarters and most cash-flow quarters are never filed separately. They are the difference between two periods
    with the same start date that end a quarter apart; the earliest such start date is used.
    """
    quarter_aligned = (
        series.filter(
            f"kind = '{FLOW}' AND valor IS NOT NULL AND data_inicio < data_fim"
        )
        .filter(is_quarter_start("data_inicio") & is_quarter_end("data_fim"))
        .withColumn(
            "reported", to_quarter_index("data_inicio") == to_quarter_index("data_fim")
        )
    )
    window = Window.partitionBy("id_empresa", "metric", "data_inicio").orderBy(
        to_quarter_index("data_fim")
    )
    with_previous = quarter_aligned.withColumn(
        "before", F.max("valor").over(window.rangeBetween(-1, -1))
    )
    candidates = with_previous.filter("reported OR before IS NOT NULL")
    return earliest_per_key(
        candidates,
        ["id_empresa", "metric", "data_fim"],
        [desc("reported"), "data_inicio"],
    ).selectExpr(
        "id_empresa",
        "metric",
        "data_fim AS quarter_end",
        "if(reported, valor, valor - before) AS valor",
        "if(reported, 'reported', 'derived') AS origin",
    )
