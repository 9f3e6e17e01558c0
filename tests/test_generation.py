"""Test direct and hierarchical summarization with a caller-supplied text generator."""

import re
import threading

from starsift.functions.prompts import ERROR_PREFIX
from starsift.operators import layering
from starsift.operators.generation import LiveModel
from starsift.operators.offline_model import list_keywords
from starsift.queries import summaries
from tests.helpers import collect_rows

KEYWORDS_SCHEMA = "product_name string, sentiment string, word string, n long"


def keep_everything(prompt):
    """Fake model that echoes every input word, so the final summary shows what it received."""
    input_text = prompt.split("---")[1]
    if "outage" in input_text:
        raise TimeoutError("no answer")
    return " ".join(re.findall(r"\w+", input_text))


def run_hierarchical_summary(spark, keywords_by_product, generate=keep_everything):
    keywords = [
        (name, "positive", word, 1)
        for name, words in keywords_by_product.items()
        for word in words
    ]
    keywords = spark.createDataFrame(
        keywords + [("calm", "neutral", "biasa", 1)], KEYWORDS_SCHEMA
    )
    model = LiveModel(generate)
    result_df = layering.summarize_hierarchically(
        keywords, model, batch_size=2, fan_in=3
    )
    return {row[0]: row[2:] for row in collect_rows(result_df)}


def test_final_summary_includes_all_keywords_in_order(spark, many_partitions):
    words = [f"w{n:02}" for n in range(19)]
    assert run_hierarchical_summary(spark, {"long": words, "short": words[:2]}) == {
        "long": (19, 19, 4, 10 + 3 + 1 + 1, 0, False, " ".join(words)),
        "short": (2, 2, 1, 1, 0, False, "w00 w01"),
    }


def test_failed_batch_drops_only_its_own_keywords(spark):
    assert run_hierarchical_summary(
        spark, {"some": ["a", "b", "c", "outage", "z"], "all": ["outage"]}
    ) == {
        "some": (5, 3, 2, 4, 1, False, "a b z"),
        "all": (1, 0, 1, 1, 1, True, ERROR_PREFIX + "no answer"),
    }


def test_generator_receives_each_prompt_and_failures_become_error_lines(spark, odd_dir):
    def generate(prompt):
        if "murah" in prompt:
            raise ValueError("*quota*\nused up")
        return None if "kemasan" in prompt else f"* {len(prompt)}"

    prompts = {
        row[:2]: row[3]
        for row in collect_rows(summaries.summary_prompts(spark, odd_dir))
    }
    expected = {
        request_key: (1, str(len(prompt)), False)
        for request_key, prompt in prompts.items()
    }
    expected["capped", "Pros"] = (1, ERROR_PREFIX + "*quota*\nused up", True)
    expected["soap", "Cons"] = (1, ERROR_PREFIX + "no reply", True)
    actual = collect_rows(summaries.enrich_requests(spark, odd_dir, generate))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_offline_generator_answers_every_request(spark, odd_dir):
    requests = collect_rows(summaries.summary_prompts(spark, odd_dir).drop("prompt"))
    for query in (summaries.generate_pros_cons, summaries.layered_summaries):
        actual = collect_rows(query(spark, odd_dir))
        assert [row[:3] for row in actual] == requests
        assert not any(row[-2] for row in actual)
        assert actual[-1][-1].startswith("Buyers mention: ")
        assert "wangi" in actual[-1][-1]


def test_offline_summary_depends_on_every_keyword_of_every_batch(spark):
    words = [f"w{n:03}" for n in range(54)]
    variants = {
        f"changed{n}": [*words[:n], words[n] + "x", *words[n + 1 :]] for n in range(54)
    }
    texts = [
        row[-1]
        for row in run_hierarchical_summary(
            spark, variants | {"plain": words}, list_keywords
        ).values()
    ]
    assert len(set(texts)) == 55
    assert all("And 34 more" in text and text.count("\n") == 5 for text in texts)


def test_hanging_call_returns_timeout_error(spark):
    def generate(prompt):
        if prompt == "1":
            threading.Event().wait()
        return prompt

    requests_df = spark.range(3).selectExpr("id", "CAST(id AS STRING) AS prompt")
    replies_df = LiveModel(generate, tasks=1, timeout_seconds=1).answer(requests_df)
    assert collect_rows(replies_df.drop("call_id")) == [
        (0, "0", None),
        (1, None, "no reply within 1 seconds"),
        (2, "2", None),
    ]
