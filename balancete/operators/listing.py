"""Parse the exchange's crawled company listing into complete snapshots and compute catalogue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, expr, lit, posexplode, when

from balancete.functions.documents import variant_to_long, parse_json_lenient
from balancete.functions.numbers import parse_code
from balancete.operators.relational import (
    earliest_per_key,
    greatest_id,
    null_safe_join,
    union,
    with_column_evaluated_once,
    with_exclusive_running_sum,
)
from balancete.sources.scratch import materialize

_PAGE_FIELDS = (
    "page: struct<totalPages: variant>, "
    "results: array<struct<codeCVM: string, issuingCompany: string, tradingName: string, segment: string>>"
)
_PAGES_PER_BLOCK = 4096
_ENTRIES_PER_BLOCK = 100_000

# Maps the exchange's field names to catalogue column names.
_EXCHANGE_COLUMN_MAPPING = {
    "issuingCompany": "issuing_company",
    "codeCVM": "code_cvm",
    "tradingName": "trading_name",
    "segment": "segmento",
}


def read_listing_pages(raw_pages: DataFrame) -> DataFrame:
    """Parse raw listing pages into one row per snapshot and page, with null ``results`` for invalid pages.

    A valid page has status 200 and a results array. Page 1 must also include the page count, ``total_pages``.
    """
    document = when(col("status") == 200, parse_json_lenient(col("body"), _PAGE_FIELDS))
    parsed = with_column_evaluated_once(raw_pages, "document", document)
    with_page_count = parsed.withColumn(
        "announced", variant_to_long(col("document.page.totalPages")).try_cast("int")
    )
    pages = with_page_count.selectExpr(
        "snapshot_id",
        "page_number",
        "if(page_number = 1 AND document.results IS NOT NULL, announced, NULL) AS total_pages",
        "if(page_number = 1 AND announced IS NULL, NULL, document.results) AS results",
    )
    return pages.dropDuplicates(["snapshot_id", "page_number"])


def check_snapshot_completeness(pages: DataFrame) -> DataFrame:
    """Count the valid expected pages in each snapshot and find the first missing or invalid one.

    ``pages`` is the output of ``read_listing_pages``.
    """
    # The first bad page is either page 1 or follows a fetched page, so there is no need to enumerate every page.
    candidate_pages = pages.selectExpr(
        "snapshot_id",
        "stack(3, bigint(page_number), array_size(results), page_number + 1L, NULL, 1L, NULL) AS (page, entries)",
    )
    entry_counts = candidate_pages.groupBy("snapshot_id", "page").agg(
        F.max("entries").alias("entries")
    )
    page_counts = pages.groupBy("snapshot_id").agg(
        F.max("total_pages").alias("total_pages")
    )
    expected_pages = null_safe_join(entry_counts, page_counts, ["snapshot_id"]).filter(
        "page BETWEEN 1 AND greatest(total_pages, 1)"
    )
    summary = expected_pages.groupBy("snapshot_id", "total_pages").agg(
        expr("count(entries) AS good_pages"),
        expr("nvl(sum(entries), 0) AS entries"),
        expr("int(min(page) FILTER (WHERE entries IS NULL)) AS first_bad_page"),
    )
    return summary.withColumn("complete", col("first_bad_page").isNull())


def _filter_complete_snapshot_pages(
    pages: DataFrame, completeness: DataFrame
) -> DataFrame:
    complete_snapshots = completeness.filter("complete").selectExpr(
        "snapshot_id", "greatest(total_pages, 1) AS last_page"
    )
    return null_safe_join(pages, complete_snapshots, ["snapshot_id"], "inner").filter(
        "page_number BETWEEN 1 AND last_page"
    )


def _entries(pages: DataFrame) -> DataFrame:
    return pages.select(
        "*", posexplode("results").alias("pos_on_page", "entry")
    ).withColumns(
        {
            "issuing_company": expr("nullif(entry.issuingCompany, '')"),
            "code_cvm": parse_code(col("entry.codeCVM")),
            "trading_name": expr("nullif(entry.tradingName, '')"),
            "segmento": expr("nullif(entry.segment, '')"),
        }
    )


def extract_snapshot_entries(pages: DataFrame, completeness: DataFrame) -> DataFrame:
    """Return all entries of each complete snapshot, including duplicates, numbered from 1 in listing order."""
    pages_with_counts = _filter_complete_snapshot_pages(pages, completeness).withColumn(
        "n_entries", array_size("results")
    )
    block = expr(f"page_number div {_PAGES_PER_BLOCK}")
    pages_with_offsets = with_exclusive_running_sum(
        pages_with_counts,
        ["snapshot_id"],
        "page_number",
        block,
        "n_entries",
        "entries_before",
    )
    return _entries(pages_with_offsets).selectExpr(
        "snapshot_id",
        "entries_before + pos_on_page + 1 AS entry_pos",
        "issuing_company",
        "code_cvm",
        "trading_name",
        "segmento",
    )


def get_latest_entries(pages: DataFrame) -> DataFrame:
    """Return the first entry for each CVM code from the latest complete snapshot that contains it.

    ``pages`` is the output of ``read_listing_pages``.
    """
    entries = _entries(
        _filter_complete_snapshot_pages(pages, check_snapshot_completeness(pages))
    ).filter("code_cvm IS NOT NULL")
    latest_entries = earliest_per_key(
        entries, ["code_cvm"], [desc("snapshot_id"), "page_number", "pos_on_page"]
    )
    return latest_entries.select(
        "issuing_company", "code_cvm", "trading_name", "segmento"
    )


def _with_listing_position(
    entries: DataFrame, group_sql: str, position_sql: str
) -> DataFrame:
    """Assign a 1-based ``listing_pos``, ordering entries by ``group_sql`` and then ``position_sql``."""
    with_sort_keys = entries.selectExpr(
        "*",
        f"{group_sql} AS _part",
        f"bigint({position_sql}) AS _position",
        "1 AS _one",
    )
    block = expr(f"struct(_part, _position div {_ENTRIES_PER_BLOCK} AS stretch)")
    numbered = with_exclusive_running_sum(
        with_sort_keys, [], "_position", block, "_one", "_before"
    )
    return numbered.selectExpr(
        "_before + 1 AS listing_pos", *_EXCHANGE_COLUMN_MAPPING.values()
    )


def combine_snapshots_newest_first(entries: DataFrame) -> DataFrame:
    """Combine the output of ``extract_snapshot_entries`` into one catalogue, newest snapshot first."""
    return _with_listing_position(entries, "~bigint(snapshot_id)", "entry_pos")


def parse_catalogue_csv(csv_df: DataFrame) -> DataFrame:
    """Parse a catalogue from CSV string columns, accepting either catalogue or exchange column names.

    Entry order comes from ``listing_pos``, falling back to ``snapshot_id`` and ``entry_pos``, then to file and line
    order. The trading name and segment columns are optional.
    """
    has_snapshots = {"snapshot_id", "entry_pos"} <= set(csv_df.columns)
    if not has_snapshots and "listing_pos" not in csv_df.columns:
        lines = csv_df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "monotonically_increasing_id() AS _line",
        )
        csv_df = materialize(lines, "catalogue-lines")
    entries = csv_df.withColumnsRenamed(_EXCHANGE_COLUMN_MAPPING)
    missing_columns = {
        name: lit(None).cast("string")
        for name in ("trading_name", "segmento")
        if name not in entries.columns
    }
    entries = entries.withColumns(
        {"code_cvm": col("code_cvm").try_cast("bigint"), **missing_columns}
    )
    if "listing_pos" in entries.columns:
        return entries.selectExpr(
            "bigint(listing_pos)", *_EXCHANGE_COLUMN_MAPPING.values()
        )
    return (
        combine_snapshots_newest_first(entries)
        if has_snapshots
        else _with_listing_position(entries, "_file", "_line")
    )


def compute_catalogue_upserts(catalogue: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the rows to upsert from a newer catalogue, keeping its first entry for each code and issuer.

    Existing keys are updated at their first position. New keys are appended in listing order, so an issuer with
    several codes resolves to the first one.
    """
    merge_key = ["code_cvm", "issuing_company"]
    existing_positions = catalogue.groupBy(*merge_key).agg(
        F.min("listing_pos").alias("old_pos")
    )
    joined = null_safe_join(
        earliest_per_key(
            incoming.filter("code_cvm IS NOT NULL"), merge_key, ["listing_pos"]
        ),
        existing_positions,
        merge_key,
    )
    joined = materialize(joined, "listed-pairs")
    updates = joined.filter("old_pos IS NOT NULL").selectExpr(
        "old_pos AS listing_pos", *_EXCHANGE_COLUMN_MAPPING.values()
    )
    inserts = _with_listing_position(
        joined.filter("old_pos IS NULL"), "0", "listing_pos"
    )
    return union(
        updates,
        inserts.withColumn(
            "listing_pos", col("listing_pos") + greatest_id(catalogue, "listing_pos")
        ),
    )


def diff_catalogue(catalogue: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Compare the catalogue with the output of ``get_latest_entries`` and return added, removed and changed codes."""
    new = latest_entries.selectExpr(
        "code_cvm",
        "issuing_company AS new_issuer",
        "trading_name AS new_name",
        "true AS is_listed",
    )
    old = earliest_per_key(
        catalogue.filter("code_cvm IS NOT NULL"), ["code_cvm"], ["listing_pos"]
    ).selectExpr(
        "code_cvm",
        "issuing_company AS old_issuer",
        "trading_name AS old_name",
        "true AS was_listed",
    )
    change_kind = """
        CASE WHEN was_listed IS NULL THEN 'added'
             WHEN is_listed IS NULL THEN 'removed'
             WHEN NOT (old_issuer <=> new_issuer AND old_name <=> new_name) THEN 'changed' END AS change_kind"""
    diff = old.join(new, "code_cvm", "full").selectExpr(
        "code_cvm", change_kind, "old_issuer", "new_issuer", "old_name", "new_name"
    )
    return diff.filter("change_kind IS NOT NULL")
