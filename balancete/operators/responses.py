"""Select one response per URL from the landed fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, countDistinct, expr

from balancete.operators.relational import earliest_per_key, null_safe_join

MAX_LOOKUP_ATTEMPTS = 3

_OUTCOME = """
    CASE WHEN fetched_at IS NULL THEN 'not_landed'
         WHEN attempt IS NULL THEN 'failed'
         WHEN nvl(octet_length(body), 0) = 0 THEN 'empty'
         WHEN NOT is_valid_utf8(string(body)) THEN 'bad_encoding'
         ELSE 'ok' END"""


def select_lookup_responses(
    responses: DataFrame, requested_urls: DataFrame | None = None
) -> DataFrame:
    """Select the first success within three attempts for index, detail and ticker pages, or mark them ``failed``."""
    is_success = f"status = 200 AND attempt <= {MAX_LOOKUP_ATTEMPTS}"
    attempts = responses.selectExpr(
        "url",
        f"if({is_success}, attempt, NULL) AS attempt",
        "fetched_at",
        f"if({is_success}, body, NULL) AS body",
    )
    return select_page_responses(attempts, requested_urls)


def select_page_responses(
    responses: DataFrame, requested_urls: DataFrame | None = None
) -> DataFrame:
    """Select the first attempt for filing and statement pages, regardless of status. Retries never replace it.

    Returns one row per URL with its ``outcome`` and, if that is ``ok``, the decoded ``content``. If ``requested_urls``
    is given, the result has exactly those URLs, with unfetched ones marked ``not_landed``, and no other response body
    is shuffled or decoded.
    """
    attempts = responses.select("url", "attempt", "fetched_at", "body")
    if requested_urls is not None:
        urls = requested_urls.select("url").filter("url IS NOT NULL").distinct()
        attempts = null_safe_join(attempts, urls, ["url"], "left_semi").unionByName(
            urls, allowMissingColumns=True
        )
    first_attempts = earliest_per_key(
        attempts, ["url"], [asc_nulls_last("attempt"), asc_nulls_last("fetched_at")]
    )
    return first_attempts.withColumn("outcome", expr(_OUTCOME)).selectExpr(
        "url",
        "attempt",
        "fetched_at",
        "outcome",
        "if(outcome = 'ok', string(body), NULL) AS content",
    )


def filter_by_url_prefix(responses: DataFrame, prefix: str) -> DataFrame:
    """Return the responses whose URL starts with the prefix."""
    return responses.filter(col("url").startswith(prefix))


def find_pending_fetches(
    required_urls: DataFrame, responses: DataFrame, selected_responses: DataFrame
) -> DataFrame:
    """Find required ``kind``/``url`` pairs with no ``ok`` selected response, with attempt count and last fetch time."""
    pending = required_urls.distinct().join(
        selected_responses.filter("outcome = 'ok'"), "url", "left_anti"
    )
    attempt_stats = responses.groupBy("url").agg(
        countDistinct("attempt").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return pending.join(attempt_stats, "url", "left").selectExpr(
        "kind", "url", "nvl(attempts, 0) AS attempts", "last_fetched_at"
    )
