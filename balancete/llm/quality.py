"""Quality filters that compare documents with per-language reference distributions, using only DataFrame operations.

A reference has two histograms: character classes, and the language's most common words plus one bin for all others.
The first detects all-caps text, tables, markup and symbol noise; the second detects keyword lists and text in another
language. Both are compared by Jensen-Shannon distance (0 to 1). Sampling noise dominates the histograms of short
texts, so each check requires a minimum length and includes a noise tolerance.

The texts are scanned twice, by ``find_common_words`` and ``with_text_profile``. The resulting profiles are small:
``fit_reference_histograms`` aggregates them over the full corpus or a trusted subset, and ``judge`` compares each
profile with its reference.

Null texts are treated as empty and fail the base rules. Texts are processed in full, in O(n log n) time. If a
document's language is null or has too little reference text, the global character histogram is used and the word check
is skipped. Ties among common words are broken by sort order. Duplicate rows all contribute to the references and get
identical results. Empty input produces empty output. Without any reference, only the base rules apply.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    nvl,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    rint,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from balancete.llm.columns import (
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from balancete.llm.partitioning import join_lookup_adaptive
from balancete.operators.relational import top_n_per_key
from balancete.sources.scratch import materialize

# Lowercase or caseless letters, whitespace, uppercase letters, punctuation and digits. One extra class covers the rest.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"\s",
    r"\p{L}",
    r"""[.,;:'"()?\-‘’“”«»。、，]""",
    r"\p{N}",
)
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_WHITE_SPACE_CLASS = 1
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    char_test_from_chars: int = 100
    word_test_from_words: int = 50


@dataclass(frozen=True)
class ReferenceHistograms:
    """``languages`` holds ``chars`` and ``words`` histograms per ``lang``. ``all_chars`` is the global character histogram."""

    languages: DataFrame
    all_chars: Sequence[float]


def find_common_words(
    documents: DataFrame, top_n: int = 16, max_length: int = 4
) -> DataFrame:
    """Return ``common_words`` per ``lang``: the most frequent short words, which reflect grammar rather than topic."""
    words = documents.filter("lang IS NOT NULL").select(
        "lang", explode(split_words(text_or_empty())).alias("word")
    )
    counts = words.filter(length("word") <= max_length).groupBy("lang", "word").count()
    top_words = top_n_per_key(counts, ["lang"], [desc("count"), "word"], top_n).groupBy(
        "lang"
    )
    return materialize(
        top_words.agg(sort_array(collect_list("word")).alias("common_words")),
        "common-words",
    )


def with_text_profile(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the base metrics and two histograms: ``char_counts`` and, for languages in the vocabulary, ``word_counts``.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram). The texts are not shuffled unless the
    vocabulary has too many languages to broadcast.
    """
    temp_cols = [
        unique_column_name(documents, base_name)
        for base_name in ("common", "words", "windows")
    ]
    text, (common_words, words, window_hashes) = text_or_empty(), map(col, temp_cols)
    enriched = join_lookup_adaptive(
        documents,
        vocabulary.withColumnRenamed("common_words", temp_cols[0]),
        ["lang"],
        "doc_id",
    )
    enriched = enriched.withColumn(temp_cols[1], split_words(text)).withColumn(
        temp_cols[2], _hash_word_windows(words)
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_profile(char_counts: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": _array_sum(char_counts) - char_counts[_WHITE_SPACE_CLASS],
            "n_symbols": when(
                element_at(char_counts, -1) > 0, regexp_count(text, lit(SYMBOL))
            ).otherwise(0),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, window_hashes),
        }
        metric_cols = (
            value.cast("bigint").alias(name) for name, value in metrics.items()
        )
        return struct(
            *metric_cols,
            char_counts.alias("char_counts"),
            _count_common_words(words, common_words).alias("word_counts"),
        )

    return with_struct_fields(
        enriched, let(_count_char_classes(text), build_profile)
    ).drop(*temp_cols)


def fit_reference_histograms(
    profiles: DataFrame, min_reference_words: int = 2000
) -> ReferenceHistograms:
    """Compute reference histograms for each language with enough words. ``profiles`` should be materialized.

    Word counts are summed. Character classes use the median per-document proportion, which is robust to outliers.
    """

    def aggregate_bins(
        histogram: Column, agg_expr: Column, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        bins = profiles.select(*group_cols, posexplode(histogram).alias("bin", "value"))
        grouped = (
            bins.groupBy(*group_cols, "bin")
            .agg(agg_expr.alias("value"))
            .groupBy(*group_cols)
        )
        return grouped.agg(
            sort_array(collect_list(struct("bin", "value")))["value"].alias(output_col)
        )

    # Round first so the exact median tracks at most 1,001 distinct values.
    proportions = _normalize_histogram(col("char_counts"))
    median = F.median(rint(col("value") * 1000))
    word_histograms = aggregate_bins(
        col("word_counts"), F.sum("value"), ["lang"], "words"
    )
    languages = aggregate_bins(proportions, median, ["lang"], "chars").join(
        word_histograms, "lang"
    )
    languages = materialize(
        languages.filter(_array_sum(col("words")) >= min_reference_words), "references"
    )
    return ReferenceHistograms(
        languages, aggregate_bins(proportions, median, [], "chars").first().chars
    )


def judge(
    profiles: DataFrame,
    references: ReferenceHistograms,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``char_distance`` and ``word_distance`` (null for skipped checks) and the ``base_failed`` and ``kept`` flags."""
    struct_name = unique_column_name(profiles, "reference")
    lookup = references.languages.select(
        "lang", struct("chars", "words").alias(struct_name)
    )
    chars, words, n_words, reference = map(
        col, ("char_counts", "word_counts", "n_words", struct_name)
    )
    reference_chars = coalesce(reference["chars"], lit(list(references.all_chars)))
    char_distance = when(
        _array_sum(chars) >= thresholds.char_test_from_chars,
        jensen_shannon_distance(chars, reference_chars),
    )
    word_distance = when(
        n_words >= thresholds.word_test_from_words,
        jensen_shannon_distance(words, reference["words"]),
    )
    distances = struct(
        char_distance.alias("char_distance"), word_distance.alias("word_distance")
    )
    scored = with_struct_fields(
        join_lookup_adaptive(profiles, lookup, ["lang"], "doc_id"), distances
    ).drop(struct_name)

    def exceeds_threshold(distance_col: str, threshold: float, bins: Column) -> Column:
        # Sampling noise gives n words an expected squared distance of about bins / (8 n ln 2). Allow twice that.
        tolerance = try_divide(array_size(bins), 4 * log(2) * n_words)
        return coalesce(col(distance_col) ** 2 > threshold**2 + tolerance, lit(False))

    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    chars_failed = exceeds_threshold(
        "char_distance", thresholds.max_char_distance, chars
    )
    words_failed = exceeds_threshold(
        "word_distance", thresholds.max_word_distance, words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | chars_failed | words_failed),
        }
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between unnormalized histograms, or null if either is null or all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_histogram(left),
        _normalize_histogram(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_histogram(histogram: Column) -> Column:
    def normalize(bins: Column) -> Column:
        return let(
            _array_sum(bins),
            lambda total: transform(bins, lambda count: try_divide(count, total)),
        )

    return let(histogram, normalize)


def _count_char_classes(text: Column) -> Column:
    """Count each character class by removing it. Spaces and a-z are stripped first, so only one regex scans the full text."""

    def count_classes(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: concat(
                array(length(remaining) - length(stripped)),
                count_classes(stripped, patterns[1:]),
            ),
        )

    def build_histogram(remaining: Column) -> Column:
        non_space_bytes = octet_length(replace(text, lit(" "), lit("")))
        ascii_counts = let(
            non_space_bytes,
            lambda size: array(
                size - octet_length(remaining), octet_length(text) - size
            ),
        )
        return zip_with(
            count_classes(remaining, CHARACTER_CLASSES),
            ascii_counts,
            lambda x, y: x + nvl(y, lit(0)),
        )

    return let(regexp_replace(text, "[a-z ]+", ""), build_histogram)


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Count occurrences of each common word, with a final bin for all other words."""

    def filter_by_length(max_bytes: Column) -> Column:
        return F.filter(words, lambda word: octet_length(word) <= max_bytes)

    def count_matches(candidates: Column) -> Column:
        return transform(
            common_words,
            lambda word: F.size(candidates) - F.size(array_remove(candidates, word)),
        )

    candidates = let(
        array_max(transform(common_words, lambda word: octet_length(word))),
        filter_by_length,
    )
    return let(
        let(candidates, count_matches),
        lambda counts: array_append(
            counts, F.size(words) - _array_sum(counts).cast("int")
        ),
    )


def _hash_word_windows(words: Column) -> Column:
    """Return sorted integers, one per window, each packing a hash of four words spanning the window and its position.

    Sorting integers is much faster than sorting the word windows themselves.
    """

    def encode_windows(pair_hashes: Column) -> Column:
        def encode_window(pair_hash: Column, pos: Column) -> Column:
            return (
                shiftleft(
                    xxhash64(pair_hash, pair_hashes[pos + (REPEAT_WINDOW - 3)]),
                    _POSITION_BITS,
                )
                + pos
            )

        return transform(
            F.slice(
                pair_hashes, 1, greatest(F.size(words) - (REPEAT_WINDOW - 1), lit(0))
            ),
            encode_window,
        )

    skip_gram_hashes = zip_with(
        words,
        F.slice(words, 3, F.size(words)),
        lambda left, right: xxhash64(left, right),
    )
    return sort_array(flatten(transform(array(skip_gram_hashes), encode_windows)))


def _count_repeated_words(words: Column, window_hashes: Column) -> Column:
    """Count words in repeated windows, counting overlaps once. Hash matches are compared in full to rule out collisions."""

    def find_duplicates(
        sorted_values: Column, key: Callable[[Column], Column]
    ) -> Column:
        def matches_adjacent(value: Column, pos: Column) -> Column:
            return (key(value) == key(get(sorted_values, pos + 1))) | (
                key(value) == key(get(sorted_values, pos - 1))
            )

        return F.filter(sorted_values, matches_adjacent)

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        # Avoid ``slice``: without codegen, it would copy the entire word array for each window.
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return concat(window, lit("\n"), start.cast("string"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, pos: least(get(starts, pos + 1) - start, lit(REPEAT_WINDOW)),
        )
        return _array_sum(gaps)

    candidates = transform(
        find_duplicates(
            window_hashes, lambda encoded: shiftright(encoded, _POSITION_BITS)
        ),
        decode_window,
    )
    duplicates = let(
        sort_array(candidates),
        lambda texts: find_duplicates(texts, lambda x: substring_index(x, "\n", 1)),
    )
    return let(
        sort_array(
            transform(duplicates, lambda x: substring_index(x, "\n", -1).cast("int"))
        ),
        count_covered_words,
    )
