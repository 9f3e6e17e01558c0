"""Test column expressions, using Python's standard library as the reference."""

import json
import posixpath
from datetime import UTC, datetime
from urllib.parse import unquote_plus

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.functions import json_text, paths, prompts, ratings, text, times
from starsift.sources import review_files
from tests.helpers import apply, reference_tokenize


def draw_examples(strategy, max_examples=600):
    """Generate a batch of Hypothesis examples, since one Spark job per example is slow."""
    examples = []

    @settings(
        max_examples=max_examples,
        database=None,
        derandomize=True,
        phases=[Phase.generate],
    )
    @given(strategy)
    def collect_example(example):
        examples.append(example)

    collect_example()
    return examples


def draw_strings(*fragments):
    return draw_examples(st.lists(st.sampled_from(fragments), max_size=9).map("".join))


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_strip_matches_python(spark):
    texts = draw_strings(*" \t\n\x0b\x1c\x1f\x85\xa0  　​﻿a😀")
    assert apply(spark, text.strip, texts) == [t.strip() for t in texts]


def test_words_match_reference_tokenizer(spark):
    texts = draw_strings(
        "Yg2", "dan", "Café", "don't", " ", " ", "\n", "\x0b", "\xa0", "İ", "K", "ok"
    )
    assert apply(spark, text.words, texts) == [reference_tokenize(t) for t in texts]


def test_tokens_split_only_on_spaces_by_default(spark):
    assert apply(spark, text.tokens, ["A  b\nc", "", None]) == [
        ["a", "", "b\nc"],
        [""],
        None,
    ]
    assert apply(spark, lambda t: text.tokens(t, True), ["A  b\nc"]) == [
        ["a", "b", "c"]
    ]


def test_terms_split_on_anything_but_ascii_letters(spark):
    assert_maps(spark, text.terms, {"Don't-DON 2x": ["don", "t", "x"], "é 12": []})


def test_rating_parses_only_plain_decimals(spark):
    valid_cases = {
        "5": 5,
        " 4\t": 4,
        "+5": 5,
        "05": 5,
        "3.9": 3,
        "4.": 4,
        "-1": -1,
        "-0.9": 0,
    }
    boundary_cases = {"2147483647.9": 2147483647, "2147483648": None, "0" * 30 + "2": 2}
    invalid_inputs = [
        "",
        None,
        "NaN",
        "4,5",
        "5/5",
        "1e0",
        ".5",
        "5d",
        "٥",
        "\xa04",
        "- 4",
    ]
    assert_maps(
        spark,
        ratings.rating,
        valid_cases | boundary_cases | dict.fromkeys(invalid_inputs),
    )


def test_missing_rating_is_negative_and_range_is_not_checked(spark):
    cases = {
        "4": "positive",
        "99": "positive",
        "3.9": "neutral",
        "0": "negative",
        None: "negative",
    }
    assert_maps(spark, lambda c: ratings.rating_to_sentiment(ratings.rating(c)), cases)


def test_rating_from_label_extracts_first_integer(spark):
    cases = {
        "bintang 5": 5,
        "10 dari 5": 10,
        "4.5": 4,
        "bintang": None,
        "2147483648": None,
    }
    assert_maps(spark, ratings.rating_from_label, cases | {"": None, None: None})


def test_decode_key_matches_python(spark):
    escapes = "%2B %2f %25 %C3 %A9 %E2 %82 %AC %ED %A0 %80 %F0 %9F %F4 %90 %C0 %FF %E0 %00".split()
    keys = draw_strings(*escapes, "%", "%4", "%G1", "%-1", "+", "a", "é", "😀")
    assert apply(spark, paths.decode_key, keys) == [unquote_plus(key) for key in keys]


def test_product_from_path_matches_python(spark):
    names = draw_strings(".", ".", "/", "a", "json", "\n", "é")
    expected = [posixpath.splitext(posixpath.basename(name))[0] for name in names]
    assert apply(spark, paths.product_from_path, names) == expected


def test_summary_path_uses_input_bucket(spark):
    cases = {"s3://b/raw-reviews/old/a.b.json": "s3://b/summaries/a.b.json"}
    assert_maps(spark, paths.summary_path, cases)


def test_extract_url_segment_preserves_empty_segments(spark):
    cases = {
        "https://h/s/soap/review//": "soap",
        "https://h": "",
        "soap": None,
        "/": None,
    }
    assert_maps(spark, lambda url: paths.extract_url_segment(url, 2), cases)


def test_product_names_round_trip_through_safe_file_paths(spark):
    candidates = draw_strings(
        *"._/*%+ ~:é\n", "..", "~/~", "%20", "a" * 239, "._COPYING_"
    )
    names = [name for name in candidates if name]
    file_paths = apply(spark, lambda name: paths.build_product_path("", name), names)
    parts = [part for file_path in file_paths for part in file_path.split("/")]
    assert all(
        0 < len(part) <= 255 and part[0] not in "._" and part.isascii()
        for part in parts
    )
    assert not any(set(part) & set("*?[]{}\\: ") for part in parts)
    assert apply(spark, paths.product_from_file, file_paths) == names


def test_timestamps_are_formatted_and_parsed_in_utc(spark):
    naive_timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 3, 45, 1, 500),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    utc_timestamps = [ts.replace(tzinfo=UTC) for ts in naive_timestamps]
    formatted = apply(spark, times.iso_utc, utc_timestamps, "timestamp")
    assert formatted == [ts.isoformat() for ts in naive_timestamps]
    assert apply(spark, times.utc_date, utc_timestamps, "timestamp") == [
        ts.date() for ts in naive_timestamps
    ]
    assert (
        apply(spark, times.compact_utc, utc_timestamps, "timestamp")[0]
        == "20250309023000"
    )
    assert (
        apply(spark, lambda t: times.iso_utc(times.parse_iso_utc(t)), formatted)
        == formatted
    )


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    suffixes = [
        "02-30T10:00:00",
        "02-01T24:00:00",
        "02-01T10:00:60",
        "02-01 10:00:00",
        "02-01",
    ]
    suffixes += [
        "02-01T10:00:00Z",
        "02-01T10:00:00.1234567",
        "02-01T10:00:00.",
        "2-1T10:00:00",
    ]
    assert_maps(
        spark,
        times.parse_iso_utc,
        dict.fromkeys(f"2025-{suffix}" for suffix in suffixes),
    )


def test_review_file_must_be_valid_json_array_of_objects(spark):
    # Synthetic, deliberately malformed file contents.
    malformed = [
        None,
        "",
        "null",
        "{}",
        '{"review_text": "a"}',
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}]]",
    ]
    malformed += [
        "[{}][{}]",
        "[{}],[{}]",
        "[{}, null]",
        "[{}, 1]",
        '[{}, ""]',
        "[[{}]]",
        "[{'a': 1}]",
    ]
    malformed += [
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1.}]',
        '[{"a": "x\ny"}]',
        '[{"a": "x',
    ]
    assert_maps(spark, review_files.records, dict.fromkeys(malformed))


def test_record_fields_are_preserved_verbatim(spark):
    literals = [
        "5",
        "4.50",
        "1e0",
        "-0",
        "-0.0",
        "1E+2",
        "99999999999999999999",
        "true",
    ]
    cases = {
        f'[{{"star_rating" :\n{literal}}}]': [(literal, None)] for literal in literals
    }
    cases |= {
        " [ ]\n": [],
        '[{}, {"Review_Text": "x", "more": {"review_text": "y"}}]': [(None, None)] * 2,
        r'[{"review_text": "é \"a\": 4.50", "star_rating": " 4"}]': [
            (" 4", 'é "a": 4.50')
        ],
    }
    assert_maps(spark, review_files.records, cases)


@pytest.mark.parametrize("ascii_only", [False, True])
def test_pretty_json_matches_json_dumps(spark, ascii_only):
    schema = StructType.fromDDL(
        "n int, inner struct<lines: array<string>, name: string>"
    )
    strings = st.text('a[]",\\\n é😀', max_size=4)
    inner = st.fixed_dictionaries(
        {"lines": st.lists(strings), "name": st.none() | strings}
    )
    values = [
        {"n": 4, "inner": dict(sorted(fields.items()))}
        for fields in draw_examples(inner, 200)
    ]
    actual = apply(
        spark,
        lambda v: json_text.to_pretty_json(v, schema, ascii_only),
        values,
        schema.simpleString(),
    )
    expected = [
        json.dumps(value, indent=4, ensure_ascii=ascii_only) for value in values
    ]
    assert [document.lower() for document in actual] == expected


def test_replies_are_parsed_into_lines(spark):
    cases = {
        "* a\r\n\n  * b*\n\xa0": ["a\r", "", "   b"],
        "**": [""],
        None: [prompts.ERROR_PREFIX + "*busy*\nlater"],
    }
    assert_maps(
        spark,
        lambda reply: prompts.parse_reply_lines(reply, lit("*busy*\nlater")),
        cases,
    )


def test_prompt_includes_category_and_keywords(spark):
    [prompt] = apply(
        spark,
        lambda keywords: prompts.build_prompt(lit("Cons"), keywords),
        ["100%s, b"],
    )
    assert prompt.startswith("\n    You are a helpful assistant")
    assert "list of the main Cons.\n" in prompt
    assert prompt.endswith(
        "---\n    100%s, b\n    ---\n    \n    SUMMARY OF CONS:\n    "
    )
