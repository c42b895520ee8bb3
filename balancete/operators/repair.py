"""Repair a statement store by clearing balance sheet start dates and deduplicating reports and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from balancete.operators.relational import null_safe_join, union
from balancete.operators.store import find_invalid_ids, is_balance_sheet
from balancete.statements import REPORT_KEY

IS_RETAINED = "outcome IN ('kept', 'moved')"

_OUTCOME = """
    CASE WHEN merged_id IS NULL THEN 'no_report'
         WHEN descricao IS NULL THEN 'no_label'
         WHEN survivor.id_dado != id_dado THEN 'superseded'
         WHEN merged_id != id_relatorio THEN 'moved'
         ELSE 'kept' END"""


def merge_reports(reports: DataFrame) -> DataFrame:
    """Add each report's merge target (``merged_id``, ``merged_start``) and the ``reason`` for dropping it, if any.

    Balance sheet start dates are set to null, then duplicates merge into the report with the lowest id. ``reason`` is
    null for retained reports. A report without a company or title has no merge target.
    """
    key = ["id_empresa", "tipo_relatorio", "merged_start", "data_fim"]
    is_valid = expr("id_empresa IS NOT NULL AND tipo_relatorio IS NOT NULL")
    valid = reports.filter(is_valid).withColumn(
        "merged_start", when(~is_balance_sheet(), col("data_inicio"))
    )
    merged = null_safe_join(
        valid, valid.groupBy(*key).agg(F.min("id_relatorio").alias("merged_id")), key
    )
    invalid = reports.filter(~is_valid).selectExpr(
        "*", "nvl2(id_empresa, 'no_title', 'no_company') AS reason"
    )
    with_reason = merged.selectExpr(
        "*", "if(merged_id = id_relatorio, NULL, 'merged') AS reason"
    )
    return with_reason.unionByName(invalid, allowMissingColumns=True)


def merge_lines(lines: DataFrame, merged_reports: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, if it has a report and a label, its merge target and ``survivor``.

    The survivor is the first line per merged report and label, ordered by original start date (nulls first), then id.
    Lines are shuffled once by report, and again only if that report is part of a merge. They keep its ``id_empresa``.
    """
    targets = merged_reports.filter("reason = 'merged'").selectExpr(
        "merged_id AS id_relatorio", "true AS is_target"
    )
    report_mapping = merged_reports.join(
        targets.distinct(), "id_relatorio", "left"
    ).selectExpr(
        "id_relatorio",
        "id_empresa",
        "data_inicio AS old_start",
        "merged_id",
        "merged_start",
        "nvl(is_target, merged_id != id_relatorio) AS is_merged",
    )
    mapped_lines = lines.filter("id_relatorio IS NOT NULL").join(
        report_mapping, "id_relatorio", "left"
    )

    def with_survivor(df: DataFrame, report_column: str) -> DataFrame:
        survivor = expr("min(struct(old_start, id_dado, valor))").over(
            Window.partitionBy(report_column, "descricao")
        )
        return df.withColumn("survivor", survivor)

    unmerged = with_survivor(
        mapped_lines.filter("is_merged IS NOT true"), "id_relatorio"
    )
    merged = with_survivor(mapped_lines.filter("is_merged"), "merged_id")
    all_lines = union(unmerged, merged).unionByName(
        lines.filter("id_relatorio IS NULL"), allowMissingColumns=True
    )
    has_key = "merged_id IS NOT NULL AND descricao IS NOT NULL"
    return all_lines.selectExpr(
        *lines.columns,
        "id_empresa",
        *(
            f"if({has_key}, {column}, NULL) AS {column}"
            for column in ("merged_id", "merged_start", "survivor")
        ),
        f"{_OUTCOME} AS outcome",
    )


def count_integrity_violations(reports: DataFrame, lines: DataFrame) -> int:
    """Count duplicate ids, duplicate natural keys and missing reports referenced by lines."""
    duplicates = (
        df.groupBy(*key).count().filter("count > 1")
        for df, key in ((reports, REPORT_KEY), (lines, ("id_relatorio", "descricao")))
    )
    return union(
        *(
            violations.select("count")
            for violations in (find_invalid_ids(reports, lines), *duplicates)
        )
    ).count()
