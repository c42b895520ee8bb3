"""Conversions between the normalised store (reports and lines) and facts (one value per company, period and label)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, inline, lit, when

from balancete.functions.numbers import finite_or_null
from balancete.operators.relational import (
    ID_SHARD,
    null_safe_join,
    next_id,
    union,
    with_id_shard,
    with_new_ids,
)
from balancete.sources.scratch import materialize
from balancete.statements import BALANCE_SHEETS, FACT_KEY, REPORT_KEY

# The store does not enforce uniqueness of the fact key. Among duplicates, use the line inserted first.
FIRST_VALUE = "min_by(valor, id_dado)"


def is_balance_sheet() -> Column:
    """Return whether a row's statement holds point-in-time values rather than flows over a period."""
    return col("tipo_relatorio").isin(*BALANCE_SHEETS)


def accepts_period(period: Column) -> Column:
    """Return whether a parsed period is valid for the row's statement. Only balance sheets may omit the start date."""
    return period.isNotNull() & (period["start"].isNotNull() | is_balance_sheet())


def period_dates(period: Column) -> tuple[Column, Column]:
    """Return ``data_inicio`` and ``data_fim`` for a valid period. Balance sheets are stored with a null start date."""
    return when(~is_balance_sheet(), period["start"]).alias("data_inicio"), period[
        "end"
    ].alias("data_fim")


def filter_by_companies(df: DataFrame, companies: DataFrame | None) -> DataFrame:
    """Keep rows whose ``id_empresa`` is in ``companies``, or all rows if ``companies`` is None."""
    return (
        df
        if companies is None
        else null_safe_join(df, companies, ["id_empresa"], "left_semi")
    )


def join_report_lines(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each line to its report's company, statement and period. Non-finite amounts become null."""
    return lines.join(reports, "id_relatorio").withColumn(
        "valor", finite_or_null("valor")
    )


def get_keyed_lines(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the joined report lines with a non-null company, statement and label. Fact keys are not deduplicated."""
    return join_report_lines(reports, lines).filter(
        "id_empresa IS NOT NULL AND tipo_relatorio IS NOT NULL AND descricao IS NOT NULL"
    )


def _flag_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Return report ids and keys, with ``is_repeated`` set where another report has the same key."""
    report_keys = reports.select("id_relatorio", *REPORT_KEY)
    return report_keys.withColumn(
        "is_repeated", count("*").over(Window.partitionBy(*REPORT_KEY)) > 1
    )


def _aggregate_by_fact_key(lines: DataFrame, aggregates: str) -> DataFrame:
    """Aggregate lines by fact key. They must already be joined to reports with an ``is_repeated`` column.

    The join has co-located each report's lines, so only the lines of duplicate reports are shuffled again.
    """
    # The generator makes both branches require the same columns, so they reuse the join's shuffle.
    agg_state = expr(f"array(struct({aggregates})) AS state")
    unique = (
        lines.filter("NOT is_repeated")
        .groupBy("id_relatorio", *FACT_KEY)
        .agg(agg_state)
        .drop("id_relatorio")
    )
    duplicates = lines.filter("is_repeated").groupBy(*FACT_KEY).agg(agg_state)
    return union(unique, duplicates).select(*FACT_KEY, inline("state"))


def stored_facts(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate lines by fact key, keeping the value and id of the line inserted first."""
    keyed_lines = get_keyed_lines(_flag_duplicate_reports(reports), lines)
    return _aggregate_by_fact_key(
        keyed_lines, f"{FIRST_VALUE} AS valor, min(id_dado) AS id_dado"
    )


def has_period() -> Column:
    """Return whether a row can be assigned to a period. Balances always can; flows require a start date."""
    return col("data_inicio").isNotNull() | is_balance_sheet()


def with_aligned_start(df: DataFrame) -> DataFrame:
    """Fill null start dates with 1 January to match year-to-date flows, and flag those rows as ``aligned``."""
    return df.withColumns(
        {
            "aligned": expr("data_inicio IS NULL"),
            "data_inicio": expr("nvl(data_inicio, trunc(data_fim, 'year'))"),
        }
    )


def align_balances(lines: DataFrame) -> DataFrame:
    """Convert the output of ``get_keyed_lines`` to facts with non-null start dates.

    An aligned balance takes precedence over one stored with the same start date.
    """
    value_sql = (
        f"if(bool_or(aligned), {FIRST_VALUE} FILTER (WHERE aligned), {FIRST_VALUE})"
    )
    aligned = with_aligned_start(lines.filter(has_period()))
    return aligned.groupBy(*FACT_KEY).agg(
        expr(f"{value_sql} AS valor"), expr("bool_or(aligned) AS aligned")
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the report with the lowest id for each company, statement and period."""
    return reports.groupBy(*REPORT_KEY).agg(
        expr("min(id_relatorio) AS id_relatorio"),
        expr("min_by(ultima_atualizacao, id_relatorio) AS ultima_atualizacao"),
    )


def resolve_target_reports(
    reports: DataFrame, facts: DataFrame, after_id: int
) -> DataFrame:
    """Return the target reports for the facts: existing reports, and reports to insert, flagged ``is_new``.

    New reports get an id above ``after_id`` and their earliest ``landed_at`` as audit timestamp; existing reports are
    returned with a null audit timestamp. Duplicates are flagged ``is_repeated`` and treated as a single report, with
    their lowest id in ``report``.
    """
    incoming = facts.selectExpr(*REPORT_KEY, "landed_at", "true AS is_needed")
    combined = incoming.unionByName(
        reports.select(*REPORT_KEY, "id_relatorio"), allowMissingColumns=True
    )
    report_keys = combined.groupBy(*REPORT_KEY, "id_relatorio").agg(
        expr("min(landed_at) AS ultima_atualizacao"),
        expr("count(is_needed) > 0 AS is_arrival"),
    )
    # Rows with the same key share a shard, so one shuffle both assigns new report ids and matches existing reports.
    key_window = Window.partitionBy(ID_SHARD, *REPORT_KEY)
    sharded = with_id_shard(report_keys, REPORT_KEY).repartition(ID_SHARD)
    flagged = sharded.withColumns(
        {
            "report": F.min("id_relatorio").over(key_window),
            "is_needed": F.max("is_arrival").over(key_window),
            "is_repeated": count("id_relatorio").over(key_window) > 1,
        }
    )
    targets = flagged.filter(
        "is_needed AND is_arrival = (report IS NULL)"
    ).withColumnRenamed("is_arrival", "is_new")
    with_ids = targets.withColumn(
        "report", coalesce("report", next_id(REPORT_KEY, after_id, col("is_new")))
    )
    columns = [*REPORT_KEY, "ultima_atualizacao", "report", "is_new", "is_repeated"]
    return with_ids.selectExpr(
        "if(is_new, report, id_relatorio) AS id_relatorio", *columns
    )


def build_line_upserts(
    target_reports: DataFrame, lines: DataFrame, facts: DataFrame, after_id: int
) -> DataFrame:
    """Build the lines that upsert ``facts`` into the target reports, with fact key, ``is_new`` and ``old_valor``.

    ``target_reports`` comes from ``resolve_target_reports``, and the facts must have unique keys. An existing fact
    updates the line that ``stored_facts`` reads; any other gets a new line with an id above ``after_id``. Facts are
    shuffled with their report id instead of the full report key, and those of new reports skip matching against stored
    lines. The result reads from materialized intermediates.
    """
    canonical_reports = target_reports.filter("id_relatorio = report").select(
        *REPORT_KEY, "id_relatorio", "is_new"
    )
    resolved_facts = null_safe_join(
        facts, canonical_reports, REPORT_KEY, "inner"
    ).select("id_relatorio", "descricao", "valor", "is_new")
    resolved_facts = materialize(resolved_facts, "placed-facts")
    incoming = resolved_facts.filter("NOT is_new").selectExpr(
        "id_relatorio", "descricao", "valor AS new_valor", "true AS is_sent"
    )
    combined = join_report_lines(
        target_reports.filter("NOT is_new"),
        lines.unionByName(incoming, allowMissingColumns=True),
    )
    aggregates = (
        "min(id_dado) AS id_dado, nvl(min_by(id_relatorio, id_dado), min(report)) AS id_relatorio, "
        f"{FIRST_VALUE} AS old_valor, max(new_valor) AS valor, max(is_sent) AS is_sent"
    )
    matched = materialize(
        _aggregate_by_fact_key(combined, aggregates).filter("is_sent").drop("is_sent"),
        "matched-facts",
    )

    line_columns = ["id_relatorio", "descricao", "valor"]
    new_facts = union(
        matched.filter("id_dado IS NULL").select(line_columns),
        resolved_facts.filter("is_new").select(line_columns),
    )
    new_lines = materialize(
        with_new_ids(new_facts, line_columns[:2], "id_dado", after_id), "new-lines"
    )
    # Spark eliminates a left join on an aggregate's grouping key when only the left side's columns are selected.
    report_keys = canonical_reports.groupBy("id_relatorio").agg(
        *(first(column).alias(column) for column in REPORT_KEY)
    )
    inserts = new_lines.join(report_keys, "id_relatorio", "left").selectExpr(
        "*", "double(NULL) AS old_valor", "true AS is_new"
    )
    updates = matched.filter("id_dado IS NOT NULL").withColumn("is_new", lit(False))
    return union(updates, inserts).select(
        "id_dado", "id_relatorio", *FACT_KEY, "valor", "old_valor", "is_new"
    )


def build_merge_markers(upserts: DataFrame) -> DataFrame:
    """Convert line upserts to marker rows with no line id or value, to propagate ``is_new`` to facts without a join."""
    return upserts.select("id_relatorio", "descricao", "is_new")


def facts_after_merge(reports: DataFrame, lines_and_markers: DataFrame) -> DataFrame:
    """Return the facts for written lines and their merge markers, labelled ``inserted``, ``updated`` or ``kept``."""
    keyed_lines = get_keyed_lines(_flag_duplicate_reports(reports), lines_and_markers)
    action_sql = "CASE bool_or(is_new) WHEN true THEN 'inserted' WHEN false THEN 'updated' ELSE 'kept' END"
    return _aggregate_by_fact_key(
        keyed_lines, f"{FIRST_VALUE} AS valor, {action_sql} AS merge_action"
    )


def find_invalid_ids(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Find duplicate line ids, duplicate report ids, and report ids that are referenced by lines but do not exist."""
    duplicate_line_ids = (
        lines.groupBy(col("id_dado").alias("id")).count().filter("count > 1")
    )
    report_ids = union(
        reports.selectExpr("id_relatorio AS id", "1 AS n"),
        lines.selectExpr("id_relatorio AS id", "0 AS n"),
    )
    return union(
        duplicate_line_ids,
        report_ids.groupBy("id").agg(F.sum("n").alias("count")).filter("count != 1"),
    )
