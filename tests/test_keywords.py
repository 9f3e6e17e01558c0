"""Test keyword lists and summary documents against hand-computed cases and a Python reference."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starsift.operators import keywords, words
from starsift.operators.reviews import count_per_product
from starsift.queries import summaries
from starsift.sources.tables import RAW_FILES
from tests.helpers import reference_tokenize, create_reviews_df, collect_rows

EDGE_CASES = [
    ("p1", "5", "Wangi enak, wangi segar!"),
    ("p1", "3", "biasa saja yg2"),
    ("p1", None, "kemasan\nrusak café"),
    ("p1", "4", "don't 100% OK \n ok"),
    ("p1", "1", ""),
    ("p1", "abc", None),
    ("p1", "3.9", "Tidak jelek"),
    ("p2", "5", "yang dan itu 123"),
    ("p3", "5", " ".join(["bagus"] * 11 + ["murah"] * 10)),
]


def test_keyword_lists_for_edge_cases(spark):
    reviews_df = create_reviews_df(spark, EDGE_CASES)
    result_df = keywords.with_keywords_by_sentiment(
        count_per_product(reviews_df), reviews_df, "product_name"
    )
    positive_keywords = ["\n", "dont", "enak", "ok", "segar", "wangi"]
    assert collect_rows(result_df) == [
        (
            "p1",
            7,
            positive_keywords,
            ["caf", "kemasan\nrusak"],
            ["biasa", "jelek", "saja"],
        ),
        ("p2", 1, [], [], []),
        ("p3", 1, ["murah"], [], []),
    ]


def test_top_k_keeps_words_above_frequency_cap(spark):
    top_k_df = keywords.select_top_k(
        words.count_words(create_reviews_df(spark, EDGE_CASES[-1:]))
    )
    assert collect_rows(top_k_df.select("word", "n", "rank")) == [
        ("bagus", 11, 1),
        ("murah", 10, 2),
    ]


def reference_keyword_lists(body):
    counts = {"positive": Counter(), "negative": Counter(), "neutral": Counter()}
    for record in json.loads(body):
        rating_match = re.fullmatch(
            r"\s*([+-]?\d+)(\.\d*)?\s*", str(record.get("star_rating")), re.A
        )
        stars = int(rating_match[1]) if rating_match else 0
        sentiment = (
            "positive" if 3 < stars < 2**31 else "neutral" if stars == 3 else "negative"
        )
        counts[sentiment].update(reference_tokenize(record.get("review_text")))
    return {
        f"{sentiment}_keywords": sorted(
            word for word, n in word_counts.items() if n <= 10
        )
        for sentiment, word_counts in counts.items()
    }


@pytest.mark.parametrize("tables", ["sample", "boundary cases"])
def test_dry_run_documents_match_job_output(spark, data_root, odd_dir, tables):
    data_dir = f"{data_root}/sf0.01" if tables == "sample" else odd_dir
    uploads_by_id = {
        u["upload_id"]: u
        for u in pq.read_table(RAW_FILES.location(data_dir)).to_pylist()
    }
    expected = {}
    for row in summaries.summarize_files_job(spark, data_dir).collect():
        upload = uploads_by_id[row.upload_id]
        expected[row.summary_path] = {
            "product_name": row.product_name,
            "last_updated_utc": upload["uploaded_at"].replace(tzinfo=None).isoformat(),
            "generation_inputs": reference_keyword_lists(upload["body"]),
            "summary": {"pros": row.pros, "cons": row.cons},
        }
    actual = {
        row.summary_path: json.loads(row.document)
        for row in summaries.summary_documents(spark, data_dir).collect()
    }
    for document in actual.values():
        for section, lines in document["summary"].items():
            document["summary"][section] = "\n".join(lines) if lines else None
    assert actual == expected
