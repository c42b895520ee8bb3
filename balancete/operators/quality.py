"""Data quality checks on stored and filed data: key violations, filing gaps, reconciliation and volume profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lag,
    lead,
    min_by,
    month,
    when,
    year,
)

from balancete.functions.dates import to_quarter_index, quarter_start_date
from balancete.functions.numbers import finite_or_null
from balancete.metrics import TOTAL_ASSETS, TOTAL_LIABILITIES_AND_EQUITY
from balancete.operators.relational import (
    apply_clustered,
    latest_per_key,
    null_safe_join,
    union,
)
from balancete.operators.restatements import LOAD_ORDER, newest_loads
from balancete.operators.series import is_primary_line, metric_series
from balancete.operators.store import is_balance_sheet
from balancete.sources.scratch import materialize
from balancete.statements import FILING_KEY, INCOME, PERIOD_KEY, REPORT_KEY

# Filed amounts are rounded, so totals may be off by this much.
ROUNDING_TOLERANCE = 1

# 2^16 registers per HyperLogLog sketch give a standard error of about 0.4%.
_SKETCH_BITS = 16


def _find_failed_checks(
    df: DataFrame, id_column: str, duplicate_problem: str, checks: dict[str, str]
) -> DataFrame:
    """Return one row per input row and failed check. Ids above ``first_id`` are reported as ``duplicate_problem``."""
    checks = {**checks, duplicate_problem: f"first_id < {id_column}"}
    problems_sql = ", ".join(
        f"if({check}, '{problem}', NULL)" for problem, check in checks.items()
    )
    return (
        df.filter(" OR ".join(checks.values()))
        .selectExpr("*", f"explode(array_compact(array({problems_sql}))) AS problem")
        .selectExpr(
            "problem",
            f"{id_column} AS row_id",
            f"if(problem = '{duplicate_problem}', first_id, NULL) AS first_id",
        )
    )


def _with_first_id(
    df: DataFrame, candidates: DataFrame, key: list[str], id_column: str
) -> DataFrame:
    """Add ``first_id``, the lowest id per key, to rows whose key is duplicated in ``candidates``.

    Nearly all keys are distinct, so map-side aggregation would buffer a whole row group without reducing it.
    Keys are counted after a shuffle on the first key column instead.
    """
    aggregations = F.min(id_column).alias("first_id"), count("*").alias("n_rows")
    key_counts = apply_clustered(
        candidates, key[:1], lambda subset: subset.groupBy(*key).agg(*aggregations)
    )
    return null_safe_join(
        df, materialize(key_counts.filter("n_rows > 1"), "repeated-keys"), key
    )


def find_integrity_violations(
    companies: DataFrame, reports: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find reports and lines with duplicate natural keys, missing data or broken references, one row per problem."""
    # Ids compress so well that millions of them would be broadcast without the hint.
    referenced_ids = materialize(
        lines.select("id_relatorio").distinct(), "referenced-reports"
    ).hint("merge")
    checked_reports = (
        _with_first_id(reports, reports, list(REPORT_KEY), "id_relatorio")
        .join(
            companies.selectExpr("id_empresa", "true AS has_company"),
            "id_empresa",
            "left",
        )
        .join(
            referenced_ids.selectExpr("id_relatorio", "true AS has_lines"),
            "id_relatorio",
            "left",
        )
    )
    report_checks = {
        "report_no_company": "has_company IS NULL",
        "report_no_title": "tipo_relatorio IS NULL",
        "report_no_lines": "has_lines IS NULL",
    }
    line_key = ["id_relatorio", "descricao"]
    # Few reports are missing, so joining against only those avoids shuffling and sorting the lines.
    missing_reports = materialize(
        referenced_ids.join(reports, "id_relatorio", "left_anti"), "missing-reports"
    )
    checked_lines = (
        _with_first_id(lines, lines.dropna(subset=line_key), line_key, "id_dado")
        .join(
            missing_reports.selectExpr("id_relatorio", "true AS lacks_report"),
            "id_relatorio",
            "left",
        )
        .withColumn("valor", finite_or_null("valor"))
    )
    line_checks = {
        "line_no_report": "id_relatorio IS NULL OR lacks_report",
        "line_no_label": "descricao IS NULL",
        "line_no_value": "valor IS NULL",
    }
    return union(
        _find_failed_checks(
            checked_reports, "id_relatorio", "report_repeated", report_checks
        ),
        _find_failed_checks(checked_lines, "id_dado", "line_repeated", line_checks),
    )


def infer_fiscal_calendars(reports: DataFrame) -> DataFrame:
    """Return the most common start month of each company's full-year income statements, and whether TTM supports it."""
    is_full_year = f"tipo_relatorio = '{INCOME}' AND day(data_inicio) = 1 AND data_fim = date_sub(add_months(data_inicio, 12), 1)"
    month_counts = (
        reports.filter("id_empresa IS NOT NULL")
        .selectExpr("id_empresa", f"if({is_full_year}, data_inicio, NULL) AS start")
        .distinct()
        .repartition("id_empresa")
        .groupBy("id_empresa", month("start").alias("month"))
        .agg(count("start").alias("years"), F.max("start").alias("last_start"))
    )
    calendars = month_counts.groupBy("id_empresa").agg(
        F.expr("sum(years) AS full_years"),
        F.expr("max_by(month, struct(years, last_start)) AS start_month"),
    )
    return calendars.withColumn("supported", col("start_month").isin(1, 4))


def find_filing_gaps(reports: DataFrame) -> DataFrame:
    """Find each range of consecutive calendar quarters in which no report ends, per company and statement."""
    covered_quarters = (
        reports.filter("id_empresa IS NOT NULL AND tipo_relatorio IS NOT NULL")
        .select(
            "id_empresa",
            "tipo_relatorio",
            to_quarter_index("data_fim").alias("quarter"),
        )
        .distinct()
    )
    window = Window.partitionBy("id_empresa", "tipo_relatorio").orderBy("quarter")
    gaps = covered_quarters.withColumn(
        "first_missing", lag("quarter").over(window) + 1
    ).filter("first_missing < quarter")
    return gaps.select(
        "id_empresa",
        "tipo_relatorio",
        quarter_start_date(col("first_missing")).alias("gap_start"),
        date_sub(quarter_start_date(col("quarter")), 1).alias("gap_end"),
        F.expr("quarter - first_missing AS n_quarters"),
    )


def check_balance_equation(lines: DataFrame) -> DataFrame:
    """Check that assets equal liabilities plus equity in each balance sheet.

    Accepts the output of ``get_keyed_lines`` or ``stored_facts``.
    """

    def first_value(condition: Column) -> Column:
        return min_by("valor", when(condition, col("id_dado")))

    totals = (
        lines.filter(is_balance_sheet())
        .groupBy(*PERIOD_KEY)
        .agg(
            first_value(is_primary_line(TOTAL_ASSETS)).alias("assets"),
            first_value(is_primary_line(TOTAL_LIABILITIES_AND_EQUITY)).alias("claims"),
        )
    )
    return totals.selectExpr("*", "assets - claims AS difference").selectExpr(
        "*",
        f"""CASE WHEN difference IS NULL THEN 'incomplete'
                 WHEN abs(difference) <= {ROUNDING_TOLERANCE} THEN 'balanced'
                 ELSE 'unbalanced' END AS verdict""",
    )


def find_unit_errors(facts: DataFrame, factor: int = 100) -> DataFrame:
    """Find balance sheets with total assets at least ``factor`` times higher, or lower, than on both adjacent dates."""
    window = Window.partitionBy("id_empresa").orderBy("data_fim")
    assets = (
        metric_series(facts, (TOTAL_ASSETS,))
        .filter("valor > 0")
        .select(
            "id_empresa",
            "data_fim",
            "valor",
            lag("valor").over(window).alias("previous_valor"),
            lead("valor").over(window).alias("next_valor"),
        )
    )
    direction_sql = f"""
        CASE WHEN valor >= {factor} * previous_valor AND valor >= {factor} * next_valor THEN 'high'
             WHEN previous_valor >= {factor} * valor AND next_valor >= {factor} * valor THEN 'low' END"""
    return assets.withColumn("direction", F.expr(direction_sql)).filter(
        "direction IS NOT NULL"
    )


def detect_suffix_drift(filed_facts: DataFrame) -> DataFrame:
    """Find labels whose account code changed between filings, e.g. when a new line shifts the occurrence numbers."""
    label_key = ["id_empresa", "tipo_relatorio", "descricao"]
    current_period = filed_facts.filter("conta IS NOT NULL AND data_fim = filing_date")
    window = Window.partitionBy(*label_key).orderBy("filing_date")
    with_previous = latest_per_key(
        current_period, [*label_key, "filing_date"], LOAD_ORDER
    ).select(
        *label_key,
        "filing_date",
        "conta",
        lag("filing_date").over(window).alias("previous_filing_date"),
        lag("conta").over(window).alias("previous_conta"),
    )
    return with_previous.filter("conta != previous_conta")


def reconcile_subtotals(filed_facts: DataFrame) -> DataFrame:
    """Compare every subtotal in each filing's latest load with the sum of its leaf accounts.

    A dotted account code encodes all its ancestors, so accounts roll up directly: two aggregations cover any depth.
    """
    statement_key = [*FILING_KEY, "tipo_relatorio", "data_inicio", "data_fim"]

    def explode_self_and_ancestors(
        accounts: DataFrame, rollup_condition: str
    ) -> DataFrame:
        return (
            accounts.selectExpr(
                "*", "length(conta) - length(replace(conta, '.')) + 1 AS depth"
            )
            .selectExpr(
                "*",
                f"explode(sequence(if({rollup_condition}, 1, depth), depth)) AS level",
            )
            .selectExpr(
                "* EXCEPT (conta)",
                "substring_index(conta, '.', level) AS conta",
                "level = depth AS is_self",
            )
        )

    latest_facts = (
        newest_loads(filed_facts)
        .filter("conta IS NOT NULL")
        .withColumn("valor", finite_or_null("valor"))
    )
    accounts = (
        explode_self_and_ancestors(latest_facts, "true")
        .groupBy(*statement_key, "conta")
        .agg(
            F.expr("max_by(valor, fact_id) FILTER (WHERE is_self) AS valor"),
            F.expr("bool_or(is_self) AS is_filed"),
            F.expr("bool_and(is_self) AS is_leaf"),
        )
        .filter("is_filed")
    )
    subtotals = (
        explode_self_and_ancestors(accounts, "is_leaf")
        .filter("is_self != is_leaf")
        .groupBy(*statement_key, "conta")
        .agg(
            F.expr("max(valor) FILTER (WHERE is_self) AS valor"),
            F.expr("count_if(is_leaf) AS n_leaves"),
            F.expr("nvl(sum(valor) FILTER (WHERE is_leaf), 0d) AS leaf_sum"),
            F.expr("bool_or(is_self) AS is_filed"),
        )
        .filter("is_filed")
    )
    return subtotals.selectExpr(
        "* EXCEPT (is_filed)",
        f"abs(valor - leaf_sum) <= {ROUNDING_TOLERANCE} AS adds_up",
    )


def profile_volume(filed_facts: DataFrame) -> DataFrame:
    """Count rows and approximate distinct companies, labels and facts per statement, by filing year and overall."""
    sketch_inputs = {
        "n_companies": "id_empresa",
        "n_labels": "xxhash64(descricao)",
        "n_facts": "xxhash64(id_empresa, data_inicio, data_fim, descricao)",
    }
    yearly = filed_facts.groupBy(
        "tipo_relatorio", year("filing_date").alias("filing_year")
    ).agg(
        count("*").alias("n_rows"),
        *(
            F.expr(f"hll_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}")
            for name, expr in sketch_inputs.items()
        ),
    )
    # Sketches are mergeable, so the total over all years needs no second scan.
    return (
        yearly.withColumn("filing_year", F.expr("explode(array(filing_year, NULL))"))
        .groupBy("tipo_relatorio", "filing_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_inputs
            ),
        )
    )
