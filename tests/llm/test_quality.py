"""Tests for base quality measures (against brute force) and divergence rules. Low-quality samples are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from balancete.llm import quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def make_quality_evaluator(reference_documents):
    vocabulary = quality.find_common_words(reference_documents)
    histograms = quality.fit_reference_histograms(
        quality.with_text_profile(reference_documents, vocabulary)
    )
    return lambda documents: quality.judge(
        quality.with_text_profile(documents, vocabulary), histograms
    )


@pytest.fixture(scope="module")
def assess(spark):
    rng = random.Random(14)
    rows = [
        (0, generate_text(rng, 200, lang), lang, None) for lang in ["aa", "bb"] * 40
    ]
    rows += [(0, generate_text(rng, 50).upper(), "aa", None)] * 15 + [
        (0, "rare", "cc", None),
        (None, None, None, None),
    ]
    return make_quality_evaluator(make_df(spark, DOCUMENT_SCHEMA, rows))


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_base_measures_match_brute_force(spark, assess):
    rng = random.Random(15)
    fragments = ["a ", "a ", "a ", "b\n", "b\r\n", "\n", "😀|#\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 50_000,
        generate_text(rng, 50_000) + " " + generate_text(rng, 9) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts),
        ["kept", "N_WORDS", "word_counts", "char_distance"],
    )
    scored_df = assess(documents)
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = scored_df.select(*columns, "kept").collect()
    assert [row[:-1] for row in actual] == list(map(base_measures, texts))
    assert not any(
        row.kept and row.base_failed for row in actual
    ) and not uses_python_udf(scored_df)


def test_rejects_divergent_char_or_word_distributions_but_exempts_short_texts(
    spark, assess
):
    rng = random.Random(16)
    clean_text = generate_text(rng, 300)
    foreign_text = generate_text(rng, 300, "bb")
    cases = {
        "clean": (clean_text, "aa", True),
        "short": (generate_text(rng, 25), "aa", True),
        "shouted": (clean_text.upper(), "aa", False),
        "symbols": (clean_text.replace(" ", "### "), "aa", False),
        "digits": (" ".join(map(str, range(300))), "aa", False),
        "mislabelled": (foreign_text, "aa", False),
        "mislabelled but short": (generate_text(rng, 30, "bb"), "aa", True),
        "rare language": (generate_text(rng, 300, "cc"), "cc", True),
        "no language": (foreign_text, None, True),
        "no language, shouted": (foreign_text.upper(), None, False),
    }
    documents = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(None, text, lang, name) for name, (text, lang, _) in cases.items()],
    )
    actual = {row.source: row for row in assess(documents).collect()}
    assert {name: row.kept for name, row in actual.items()} == {
        name: case[2] for name, case in cases.items()
    }
    assert actual["clean"].char_distance < 0.05
    assert (
        actual["short"].word_distance is None
        and actual["rare language"].word_distance is None
    )


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 1], [1, 0]),
        ([0, 0], [1, 1]),
        (None, [1, 1]),
    ]
    distance = quality.jensen_shannon_distance(col("p"), col("q"))
    actual = [
        row[0]
        for row in make_df(spark, "p array<int>, q array<int>", pairs)
        .select(distance)
        .collect()
    ]
    assert actual == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_only_base_rules_apply_without_reference_histograms(spark, texts):
    assess = make_quality_evaluator(make_documents_df(spark, texts))
    assert assess(make_documents_df(spark, [])).isEmpty()
    documents = make_documents_df(spark, [" ".join(map(str, range(300))), "short"])
    assert collect_sorted(assess(documents), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
