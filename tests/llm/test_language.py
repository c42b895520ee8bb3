"""Tests for language identification on held-out texts and its error-correcting output codes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from balancete.llm import language
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(11)
    languages = rng.choices(list(SYLLABLES), [20, 2, 1, 1], k=400)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang, None)
        for doc_id, lang in enumerate(languages)
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, *rows[:5], (None, "text", None, None), (0, None, "xx", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return language.fit_language_model(examples, examples_per_language=50)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(12)
    cases = [(lang, length) for lang in SYLLABLES for length in (3, 10, 100)] + [
        ("bb", 200_000)
    ]
    documents = make_documents_df(
        spark, [generate_text(rng, length, lang).upper() for lang, length in cases]
    )
    predictions = language.identify_languages(
        with_conflicting_columns(documents, ["score", "LANG_PRED"]), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert [(row.lang_pred, row.ambiguous) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = language.identify_languages(
        make_documents_df(spark, [None, "", " \n", "123 !?", "😀 ²", "123 !?"]), model
    )
    assert (
        collect_sorted(predictions, "lang_pred", "score", "ambiguous")
        == [("und", 0, True)] * 6
    )


def test_model_is_independent_of_partitioning(examples, model):
    retrained_model = language.fit_language_model(
        examples.repartition(3), examples_per_language=50
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("count", [4, 6, 7, 60])
def test_decoding_corrects_bit_errors(count):
    rng = np.random.default_rng(0)
    codewords = language.make_codewords(count, rng)
    num_bits = codewords.shape[1]
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codewords) for b in codewords[:i]
    )
    margins = 3.0 * codewords
    for row in margins:
        row[rng.choice(num_bits, (min_distance - 1) // 2, replace=False)] *= -1
    decoder = language.LanguageModel(
        (), codewords, np.full(codewords.shape, 1 / num_bits), np.empty(0)
    )
    assert min_distance >= 4 and decoder.decode(margins).argmax(
        axis=1
    ).tolist() == list(range(count))


def test_tie_is_ambiguous_and_resolves_to_first_language():
    zero_weight_model = language.LanguageModel(
        ("aa", "bb"), np.array([[1], [-1]]), np.ones((2, 1)), np.zeros((1 << 17, 1))
    )
    assert [
        column[0] for column in zero_weight_model.predict(pa.array(["word"]), 0.1)
    ] == ["aa", 0.5, True]


@pytest.mark.parametrize(
    "texts, expected", [([], ("und", 0)), (["only one language"], ("aa", 1))]
)
def test_training_on_empty_or_single_language_data(spark, texts, expected):
    trained_model = language.fit_language_model(make_documents_df(spark, texts))
    assert collect_sorted(
        language.identify_languages(make_documents_df(spark, ["a"]), trained_model),
        "lang_pred",
        "score",
    ) == [expected]
    assert language.identify_languages(
        make_documents_df(spark, []), trained_model
    ).isEmpty()
