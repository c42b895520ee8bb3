"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and a binary logistic classifier over hashed byte n-grams is trained for each
bit. Prediction uses loss-weighted decoding (Escalera, Pujol and Radeva, 2010): it picks the language whose codeword
minimizes the classifiers' loss, weighted by each bit's training accuracy for that language. Codewords differ in many
bits, so decoding tolerates a few misclassified bits.

Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the training set was empty.
Texts are not truncated. Ties resolve to the language that sorts first and are flagged as ambiguous. Training examples
are deduplicated, and those without a language or any letters are ignored. Duplicate documents get identical
predictions. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from balancete.llm.batches import map_batches, with_computed_columns
from balancete.llm.columns import text_or_empty
from balancete.llm.partitioning import DRAW_RANGE, join_lookup_adaptive, seeded_draw
from balancete.sources.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 17
# Masks that extract 1- to 4-byte n-grams from the low bytes of a 32-bit window.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_CHUNK_BYTES = 1 << 20

# Augment each example with excerpts of these word lengths, so short texts are represented in the training set.
_EXCERPT_WORDS = (1, 3, 10)
_EPOCHS = 4
_LEARNING_RATE = 4.0
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``codewords`` (+1/-1) and ``reliability`` have a row per language, ``weights`` per n-gram bucket."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities using loss-weighted decoding."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distances = positive_loss @ (self.reliability * (self.codewords > 0)).T
        distances += negative_loss @ (self.reliability * (self.codewords < 0)).T
        # Two codewords differ in about half their bits, so twice the difference in distance approximates the log odds.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(
        self, texts: pa.Array, min_score_gap: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, its probability, and whether the top two differ by less than ``min_score_gap``."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            margins = [
                _compute_margins(self.weights, _extract_features(words))
                for words in _words(texts.filter(has_letter))
            ]
            probs = self.decode(np.array(margins, np.float64)).round(12)
            ranked = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)
            predictions[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter], ambiguous[has_letter] = (
                ranked[:, -1],
                ranked[:, -1] - ranked[:, -2] < min_score_gap,
            )
        return predictions, scores, ambiguous


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, using only the text and without a shuffle.

    A prediction is ambiguous if it is ``und`` or the top two probabilities differ by less than ``min_score_gap``.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_computed_columns(
        documents,
        text_or_empty(),
        schema,
        lambda texts: model_bc.value.predict(texts, min_score_gap),
    )


def fit_language_model(
    labelled: DataFrame,
    examples_per_language: int = 500,
    max_examples: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a seeded stratified sample.

    The sample has about ``examples_per_language`` full texts per language, capped at ``max_examples`` in total.
    Features are extracted on the executors, so the raw texts are never collected to the driver.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            rows = []
            for language, words in zip(
                batch["lang"].to_pylist(), _words(batch["text"])
            ):
                middle = len(words) // 2
                variants = [
                    words,
                    *(words[middle : middle + length] for length in _EXCERPT_WORDS),
                ]
                rows += [
                    (language, *_extract_features(variant)) for variant in variants
                ]
            yield zip(*rows)

    sample = _stratified_sample(labelled, examples_per_language, max_examples, seed)
    table = map_batches(
        sample, "lang string, buckets array<int>, values array<float>", featurize
    ).toArrow()
    languages, labels = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    examples = list(zip(table["buckets"].to_numpy(), table["values"].to_numpy()))

    rng = np.random.default_rng(seed)
    codewords = make_codewords(len(languages), rng)
    weights = _fit_bit_classifiers(examples, codewords[labels] > 0, rng)
    num_correct = np.ones(codewords.shape)
    for label, example in zip(labels, examples):
        num_correct[label] += _compute_margins(weights, example) * codewords[label] > 0
    return LanguageModel(
        tuple(languages),
        codewords,
        num_correct / num_correct.sum(axis=1, keepdims=True),
        weights,
    )


def make_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best random candidate."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, (1 << num_languages) // 2)
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    balanced_code = np.resize([1.0, -1.0], (num_languages, 1)).repeat(
        int(np.ceil(10 * np.log2(num_languages))), axis=1
    )
    candidates = (
        rng.permuted(balanced_code, axis=0)
        for _ in range(max(1, 10_000 // num_languages))
    )
    return min(
        candidates,
        key=lambda code: max(
            (code[:row] @ code[row]).max() for row in range(1, num_languages)
        ),
    )


def _stratified_sample(
    labelled: DataFrame, examples_per_language: int, max_examples: int, seed: int
) -> DataFrame:
    examples = labelled.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    counts = materialize(examples.groupBy("lang").count(), "languages")
    quota = min(examples_per_language, max_examples / max(counts.count(), 1))
    hashed = examples.withColumn("draw", seeded_draw(seed, "text"))
    # Estimate each text's rank by draw within its language, without sorting.
    ranked = join_lookup_adaptive(hashed, counts, ["lang"], "draw").withColumn(
        "rank", expr(f"draw / {DRAW_RANGE} * count")
    )
    sampled = ranked.filter(
        (col("rank") <= quota) & col("text").rlike(r"\p{L}")
    ).select("rank", "lang", "text")
    return sampled.distinct().orderBy("rank", "lang").limit(max_examples)


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
        yield text.translate(_ASCII_NON_LETTERS_TO_SPACE).split()


def _extract_features(words: list[bytes]) -> Features:
    """Return a sparse unit vector: byte n-gram hash buckets and the square roots of their relative frequencies."""
    content = b" ".join([b"", *words, b"  "])
    windows = np.ndarray(len(content) - 3, "<u4", content, strides=1)
    buckets, counts = _count_ngrams(windows[:_CHUNK_BYTES])
    for start in range(_CHUNK_BYTES, len(windows), _CHUNK_BYTES):
        chunk_buckets, chunk_counts = _count_ngrams(
            windows[start : start + _CHUNK_BYTES]
        )
        totals = np.bincount(
            np.concatenate([buckets, chunk_buckets]),
            np.concatenate([counts, chunk_counts]),
        )
        buckets = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return buckets.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        ((windows.copy() & _NGRAM_MASKS) * _HASH_MULTIPLIER)
        >> np.uint32(32 - _BUCKET_BITS),
        return_counts=True,
    )


def _compute_margins(weights: np.ndarray, features: Features) -> np.ndarray:
    buckets, values = features
    return values @ weights.take(buckets, axis=0)


def _fit_bit_classifiers(
    examples: Sequence[Features], bit_labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one logistic regression per column of ``bit_labels`` in a single stochastic gradient descent loop."""
    weights = np.zeros((1 << _BUCKET_BITS, bit_labels.shape[1]), np.float32)
    indices = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for learning_rate, i in zip(
        np.linspace(_LEARNING_RATE, 0, len(indices), dtype=np.float32), indices
    ):
        buckets, values = examples[i]
        active_weights = weights.take(buckets, axis=0)
        errors = bit_labels[i] - (1 + np.tanh(values @ active_weights / 2)) / 2
        weights[buckets] = active_weights + np.outer(values, learning_rate * errors)
    return weights
