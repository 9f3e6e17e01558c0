"""Physical plan tests for the core queries: scans, shuffles and JVM-only execution."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.operators import pages, uploads
from starsift.operators.keywords import with_keywords_by_sentiment
from starsift.operators.summaries import with_pros_and_cons
from starsift.queries import inputs, keywords, summaries
from starsift.queries.uploads import upload_reconciliation
from starsift.sources.tables import (
    RAW_FILES,
    RAW_REVIEWS,
    REVIEW_PAGES,
    repartition_if_needed,
)
from tests.helpers import get_executed_plan, make_review_rows, collect_rows, write_table


@pytest.fixture
def data_dir(data_root, configure):
    """Return the sample data path, using tiny splits and no auto-broadcast to mimic large tables."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return f"{data_root}/sf0.001"


def get_shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


def test_word_counts_are_partially_aggregated_in_jvm_before_single_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(keywords.keywords_capped(spark, data_dir))
    assert get_shuffle_keys(plan) == ["product_name, sentiment, word"]
    assert plan.index("Exchange") < plan.index("partial_count") < plan.index("INSET")
    assert (
        "ReadSchema: struct<product_name:string,star_rating:string,review_text:string>"
        in plan
    )
    assert "Python" not in plan


@pytest.mark.parametrize("query", [keywords.keywords_topk, keywords.keywords_strict])
def test_partial_top_k_runs_before_product_shuffle(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.index("Exchange") < plan.index(", 10, Partial")


def test_keywords_wide_scans_review_text_once(spark, data_dir):
    plan = get_executed_plan(keywords.keywords_wide(spark, data_dir))
    *product_keys, chunk_keys, count_keys = get_shuffle_keys(plan)
    assert (product_keys, count_keys) == (
        ["product_name"] * 2,
        "product_name, sentiment, word",
    )
    assert chunk_keys.startswith("product_name, ")
    assert plan.count("review_text:string>") == 1


def test_words_are_sorted_in_chunks_before_product_shuffle(spark, data_dir):
    plan = get_executed_plan(keywords.keyword_sets(spark, data_dir))
    product_shuffle_pos, chunk_shuffle_pos, _ = (
        match.start() for match in re.finditer("Exchange hash", plan)
    )
    assert product_shuffle_pos < plan.index("[collect_list(word") < chunk_shuffle_pos


def test_pros_and_cons_scan_model_replies_once(spark, data_dir):
    products_df = with_keywords_by_sentiment(
        spark.createDataFrame([("soap",)], "product_name string"),
        RAW_REVIEWS.load(spark, data_dir),
        "product_name",
    )
    plan = get_executed_plan(
        with_pros_and_cons(products_df, inputs.load_recorded_model(spark, data_dir))
    )
    assert plan.count("response_text:string") == 1


def test_recorded_model_skips_prompt_construction(spark, data_dir):
    assert "collect_list" not in get_executed_plan(
        summaries.enrich_requests(spark, data_dir)
    )


def test_upload_keywords_shuffle_only_by_upload_id(spark, data_dir):
    valid_df = uploads.filter_valid(uploads.validate(RAW_FILES.load(spark, data_dir)))
    assert set(
        get_shuffle_keys(get_executed_plan(uploads.with_keywords(valid_df)))
    ) == {"upload_id"}


def test_pages_are_parsed_before_any_shuffle(spark, data_dir):
    plan = get_executed_plan(pages.extract_reviews(REVIEW_PAGES.load(spark, data_dir)))
    assert plan.rindex("Exchange") < plan.index("html")


@pytest.mark.parametrize(
    ("query", "unread"),
    [(upload_reconciliation, "body")],
)
def test_unused_large_columns_are_pruned(spark, data_dir, query, unread):
    assert f"{unread}:string" not in get_executed_plan(query(spark, data_dir))


def test_small_table_of_duplicate_rows_is_repartitioned_evenly(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    write_table(
        RAW_REVIEWS,
        make_review_rows([("soap", "5", "wangi")]) * 640 * parallelism,
        tmp_path / "t",
    )
    reviews_df = repartition_if_needed(RAW_REVIEWS.read(spark, str(tmp_path / "t")))
    assert (
        reviews_df.schema.names
        == RAW_REVIEWS.read(spark, str(tmp_path / "t")).schema.names
    )
    partition_counts_df = (
        reviews_df.filter("product_name = 'soap'").groupBy(spark_partition_id()).count()
    )
    assert [n for _, n in collect_rows(partition_counts_df)] == [640] * parallelism
    assert "EqualTo(product_name,soap)" in get_executed_plan(partition_counts_df)
