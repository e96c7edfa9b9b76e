"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces   and a tail ",
    "no break wide 　 and\x1cunit \x85 spaces",
    "ÉCOLE École école İSTANBUL ΣΑΣ ǅ ß J̌. é, ́a",
    "nul\x00byte ▁marked▁ ▁ ▁▁ words▁ here",
    "<s> special</s> <unk> a<|endoftext|>b. <|ENDOFTEXT|> <|startoftext|>",
    "emoji 👩‍👩‍👧 and 世界，你好。",
    "it's e.g. a..b, c.,d 1,000.5 I'LL x.'s",
    "line\r\n\r\n  indented\n" + " " * 40 + "far",
    "x" * 3000,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replaced(words: list[str], *indices: int, mark: str = "other") -> list[str]:
    """Return a copy of ``words`` with the words at ``indices`` replaced by ``<mark><index>``."""
    return [
        f"{mark}{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_dataframe(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def benchmark(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "item_id long, text string", enumerate(texts))


def spaced_words(whole: str | None) -> list[bytes]:
    return (whole or "").encode().lower().split()


def plain_words(whole: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (whole or "").encode().lower()
    )


def word_ngrams(words: list, width: int) -> list[tuple]:
    """Return all n-grams of ``width`` words, in order."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
