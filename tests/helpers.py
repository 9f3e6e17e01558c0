"""Helpers for comparing results and building small test inputs."""

import contextlib
import io
import json
import math
import os
import re
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.tables import ALL_TABLES, RAW_REVIEWS

# Deliberately duplicates the built-in stop words, so that tests catch changes to the library's list.
STOP_WORDS = (
    "a an and the is it in on for with to of dan di ini itu yg yang ke dari dengan saya ga gak"
    " tidak tapi sudah belum juga sangat sekali banget untuk"
).split()


def collect_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def collect_timed_rows(df):
    """Like :func:`collect_rows`, with timestamps as :func:`timestamp_at` offsets and ISO dates."""

    def normalize(value):
        if isinstance(value, datetime):
            return round(value.timestamp() - timestamp_at(0).timestamp())
        return value.isoformat() if isinstance(value, date) else value

    return sort_rows(tuple(map(normalize, row)) for row in df.collect())


def sort_rows(rows):
    def sort_key(row):
        return [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match DuckDB's on the same tables."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            location = table.location(str(data_dir))
            if os.path.exists(location):
                pattern = (
                    f"{location}/*.parquet" if os.path.isdir(location) else location
                )
                connection.read_parquet(pattern).create_view(table.name)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def count_scanned_rows(df):
    """Return the file scan's row count. The DataFrame must be collected and have a linear plan."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while not node.nodeName().startswith("Scan"):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("numOutputRows").value()


def apply(spark, column_fn, values, data_type="string"):
    """Evaluate a column expression on each value and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def create_df(spark, table, rows):
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def create_reviews_df(spark, reviews):
    """Create a review archive DataFrame from (product, rating, text) tuples."""
    return create_df(spark, RAW_REVIEWS, make_review_rows(reviews))


def write_table(table, rows, path):
    pq.write_table(_to_arrow_table(table, rows), path)


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after midnight UTC on Monday, 3 March 2025."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def make_review_rows(reviews):
    """Build review archive rows from (product, rating, text) tuples."""
    return [
        (n, product, timestamp_at(n), *review)
        for n, (product, *review) in enumerate(reviews, 1)
    ]


def make_review_json(*reviews):
    return json.dumps(
        [{"star_rating": s, "review_text": text} for s, text in reviews], indent=4
    )


def make_notification_payload(*keys, bucket="lake", **extra):
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}} for key in keys
    ]
    return json.dumps({"Records": records, **extra})


def make_review_html(label, content):
    return (
        f'<article class="css-15m2bcr"><div data-testid="icnStarRating" aria-label="{label}"></div>'
        f'<p data-unify="Typography"><span data-testid="lblItemUlasan">{content}</span></p>'
        "</article>"
    )


def make_page_html(*reviews, next_button=' disabled=""'):
    articles = "".join(
        make_review_html(f"bintang {stars or ''}", text) for stars, text in reviews
    )
    return f'<body>{articles}<button aria-label="Laman berikutnya"{next_button}></button></body>'


def reference_tokenize(text):
    """Tokenize text and remove stop words in pure Python, without Spark."""
    tokens = re.sub(r"[^A-Za-z\t-\r ]", "", text or "").lower().split(" ")
    return [token for token in tokens if token and token not in STOP_WORDS]


def _to_arrow_table(table, rows):
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def _values_equal(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _get_column_types(table):
    return [
        (f.name, "instant" if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))
