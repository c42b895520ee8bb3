"""Account label analysis across companies: alias candidates, synonym groups and frequent unmapped labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    countDistinct,
    expr,
    inline,
    struct,
    try_divide,
)

from balancete.functions.documents import typed_literal
from balancete.functions.labels import jaccard, normal_form, trigrams
from balancete.metrics import STANDARD_METRICS, Registry, get_metric_labels
from balancete.operators.graph import find_connected_components
from balancete.operators.relational import null_safe_join, salted_inner_join, union
from balancete.operators.similarity import find_similar_sets
from balancete.sources.scratch import materialize

LABEL_KEY = ["tipo_relatorio", "descricao"]


def find_alias_candidates(
    facts: DataFrame,
    metrics: Registry = STANDARD_METRICS,
    threshold: float = 0.5,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Find unmapped labels that fuzzy-match a metric's label in the same statement.

    Distinct labels are scored first, and companies are counted only for those that reach ``threshold``. If the
    ``lines`` underlying the facts are provided, labels are read from them, so only matching lines need to be joined
    to their reports.
    """
    registry_rows = [
        {"metric": metric.name, "tipo_relatorio": metric.statement, "descricao": label}
        for metric in metrics
        for label in metric.labels
    ]
    registry_schema = (
        "array<struct<metric: string, tipo_relatorio: string, descricao: string>>"
    )
    registry = facts.sparkSession.range(1, numPartitions=1).select(
        inline(typed_literal(registry_rows, registry_schema))
    )
    label_trigrams = trigrams(normal_form(col("descricao")))

    # The registry is a small in-memory list, so it is safe to broadcast.
    targets = registry.select(
        "metric", "tipo_relatorio", label_trigrams.alias("target")
    )
    labels = (facts if lines is None else lines).select("descricao").dropna().distinct()
    scored = (
        labels.withColumn("spelling", label_trigrams)
        .crossJoin(broadcast(targets))
        .join(broadcast(registry), LABEL_KEY, "left_anti")
        .select(
            "metric",
            *LABEL_KEY,
            jaccard(col("spelling"), col("target")).alias("similarity"),
        )
    )
    candidates = materialize(
        scored.filter(col("similarity") >= threshold), "near-labels"
    )
    return (
        facts.join(candidates, "descricao", "left_semi")
        .groupBy(*LABEL_KEY)
        .agg(countDistinct("id_empresa").alias("n_companies"))
        .join(candidates, LABEL_KEY)
        .groupBy("metric", "descricao", "n_companies")
        .agg(F.max("similarity").alias("similarity"))
        .select("metric", "descricao", "similarity", "n_companies")
    )


def find_similar_labels(facts: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Find all pairs of near-duplicate labels within a statement, with ``label_a < label_b``."""
    labels = (
        facts.select(*LABEL_KEY)
        .distinct()
        .withColumn("form", normal_form(col("descricao")))
    )
    labels = materialize(labels, "labels").filter("length(form) >= 3")

    # Deduplicate by normalized form for the similarity search, then join back to the original labels.
    form_key = ["tipo_relatorio", "form"]
    form_counts = labels.groupBy(*form_key).agg(count("*").alias("n_labels"))
    trigram_sets = form_counts.withColumn("grams", trigrams(col("form")))
    fuzzy_matches = find_similar_sets(
        trigram_sets, ["tipo_relatorio"], "form", "grams", threshold
    )
    exact_matches = form_counts.filter("n_labels > 1").selectExpr(
        "tipo_relatorio", "form AS name_a", "form AS name_b", "1d AS similarity"
    )
    form_pairs = union(fuzzy_matches, exact_matches).withColumnRenamed("name_a", "form")
    left_labels = null_safe_join(labels, form_pairs, form_key, "inner").selectExpr(
        "tipo_relatorio",
        "descricao AS other",
        "form = name_b AS is_same",
        "name_b AS form",
        "similarity",
    )
    left_with_counts, right_with_counts = (
        null_safe_join(df, form_counts, form_key, "inner")
        for df in (left_labels, labels)
    )
    label_pairs = salted_inner_join(
        left_with_counts, right_with_counts, form_key, "n_labels"
    ).filter("NOT is_same OR other < descricao")
    return label_pairs.selectExpr(
        "tipo_relatorio",
        "least(other, descricao) AS label_a",
        "greatest(other, descricao) AS label_b",
        "similarity",
    )


def find_synonym_groups(filed_facts: DataFrame) -> DataFrame:
    """Group labels that a company filed under the same account code, merging groups transitively across companies.

    A label is linked to an account only if it was filed there on at least two dates, which excludes one-off errors.
    """
    account_key = ["id_empresa", "tipo_relatorio", "conta"]
    recurring_labels = (
        filed_facts.filter("conta IS NOT NULL")
        .groupBy(*account_key, "descricao")
        .agg(expr("min(filing_date) < max(filing_date) AS established"))
        .filter("established")
    )
    groups = find_connected_components(
        recurring_labels.withColumn("label", struct(*LABEL_KEY)), "label", account_key
    )
    return groups.selectExpr(
        "label.*", "least_member.descricao AS group_label", "group_size"
    )


def find_frequent_unmapped_labels(
    lines: DataFrame, metrics: Registry = STANDARD_METRICS, min_share: float = 0.005
) -> DataFrame:
    """Return exact counts for unmapped labels that appear on at least ``min_share`` of all labelled lines."""
    counts = (
        lines.filter("descricao IS NOT NULL")
        .groupBy("descricao")
        .agg(count("*").alias("n_lines"))
    )
    total = lines.selectExpr("count(descricao)").scalar()
    return counts.filter(~col("descricao").isin(get_metric_labels(metrics))).filter(
        try_divide("n_lines", total) >= min_share
    )
