"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.texts import WORD_PATTERN
from tillstar.operators.relational import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "123 456 !!!",
    "no\xa0break\u2003and\x00nul İSTANBUL ǅ 𝔘𝔫𝔦 😀",
    "a\r\na\r\n\n\na\n a\n",
    "w" * 70_000,
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").translate(ASCII_LOWER if lower else {})
    )


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate seeded random text in which word n-grams are very unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame. Document rows may omit their language and source."""
    num_columns = schema.count(",") + 1
    return create_literal_table(
        spark, [(*row, "en", "web")[:num_columns] for row in rows], schema
    ).repartition(3)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
