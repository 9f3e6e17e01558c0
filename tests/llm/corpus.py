"""Small synthetic corpora and pure-Python reference implementations."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\xa0word\u2003ÉÉ \x00 😀 日本語",
    "a a a a a a a a a a a a",
    "x" * 70_001,
    "it's <|endoftext|>  done , 3.14...\n\n  ΟΔΟΣ e\u0301 \u0301 İ ",
]


def create_docs_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame from (id, text) tuples, or from texts with their index as ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS_SCHEMA).repartition(num_partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count, alphabet="abcdefghiklmnoprstu"):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_sentences(rng: random.Random, count, max_words=14):
    return [
        " ".join(generate_words(rng, rng.randint(1, max_words))) + "."
        for _ in range(count)
    ]
