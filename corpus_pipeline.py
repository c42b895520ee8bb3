"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the directory of tables used to train the models.
``run`` materializes each stage's output to shared storage, so an executor failure recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from balancete.llm import language, mixing, queries, sentence_pieces, simhash, toxicity
from balancete.sources.scratch import materialize


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so added columns cannot overwrite the original ones."""
    return docs.select("text", struct("*").alias("document"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    identified_df = language.identify_languages(
        _wrap_row_in_struct(docs), queries.train_language_model(spark, sf_dir)
    )
    return identified_df.filter("NOT ambiguous").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic at a probability threshold of 0.5."""
    scored_df = toxicity.score_toxicity(
        _wrap_row_in_struct(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.BIT_RADIUS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their original ID."""
    weights = mixing.cyclic_weights(docs, queries.WEIGHT_CYCLE)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, checked by round-trip decoding."""
    return sentence_pieces.encode_pieces(
        docs, queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
