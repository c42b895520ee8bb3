"""Helpers for building small test corpora. All languages, texts and toxic terms are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ru", "ne"],
    "bb": ["sch", "ein", "ung", "ber", "ä", "tz"],
    "cc": ["eau", "oi", "é", "que", "ment", "le"],
    "dd": ["да", "не", "го", "ви", "ло", "ст"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS here ÀÉ İ ΣΑΣ",
    "123 456 --- !!!",
    "nul\x00byte \x1c\x85 é ́ 😀😀 漢字かな",
    " leading and trailing  \n\n",
    "<|endoftext|> <s> </s> <unk> <0x41> it's",
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random text with occasional line breaks. Words have 1-4 syllables, and short words recur most often."""
    syllable_counts = rng.choices([1, 2, 3, 4], [3, 2, 3, 2], k=num_words)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs from 0 and a fixed language and source."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add dummy columns with the given names, plus some that collide with internal columns or require quoting."""
    edge_case_names = ["_packed0", "_match0", "_salt0", "_block0", "a.b"]
    return df.withColumns({name: lit("clutter") for name in [*names, *edge_case_names]})


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
