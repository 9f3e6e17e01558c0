"""Check that review files, notifications and pages parse the same as with the standard library.

The JSON inputs are randomly generated, and many of them are intentionally malformed.
"""

import json
import random
import re
from html.parser import HTMLParser
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

from starsift.operators import notifications, pages
from starsift.sources import review_files
from starsift.sources.tables import NOTIFICATIONS, REVIEW_PAGES
from tests.helpers import apply, timestamp_at, create_df, sort_rows, collect_rows

SCALARS = [None, "", "a", 'é "b": 1.50,', "\\", "[", '{"s3": 1}', 0, 4.5, -1e30, True]
UNEXPECTED_VALUES = [None, "", "x", 7, [], [None], {}, [{}]]


def mutate_structure(rng, value):
    """Randomly replace, wrap or stringify nested objects and lists, and drop or reorder keys."""
    if not isinstance(value, dict | list):
        return value
    if rng.random() < 0.06:
        return rng.choice(
            [*UNEXPECTED_VALUES, [value], {"more": value}, json.dumps(value)]
        )
    if isinstance(value, list):
        return [mutate_structure(rng, item) for item in value]
    keys = [key for key in rng.sample(list(value), len(value)) if rng.random() > 0.04]
    return {key: mutate_structure(rng, value[key]) for key in keys}


def make_fuzzed_json(rng, value):
    """Serialize a mutated value as JSON, with a one-in-three chance of a single-character edit."""
    dump_options = {"indent": rng.choice([None, 2]), "ensure_ascii": rng.random() < 0.5}
    text = json.dumps(mutate_structure(rng, value), **dump_options)
    if rng.random() < 1 / 3:
        offset = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *"[]{},:\"'\\ \n0.-e/\x0c"])
        text = text[:offset] + replacement + text[offset + rng.randrange(2) :]
    return text


def loaded(text):
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None


def get_nested_field(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return json.dumps(value) if isinstance(value, bool) else value


def test_review_file_parsing_matches_stdlib(spark):
    rng = random.Random(11)
    fields = ("star_rating", "review_text")

    def make_record():
        return {field: rng.choice(SCALARS) for field in fields} | {
            "extra": {"review_text": "no"}
        }

    def parse_with_stdlib(body):
        records = loaded(body)
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            return [
                tuple(get_nested_field(record, field) for field in fields)
                for record in records
            ]
        return None

    bodies = [
        make_fuzzed_json(rng, [make_record() for _ in range(rng.randrange(4))])
        for _ in range(5000)
    ]
    actual = apply(spark, review_files.records, bodies)
    assert [
        pair for pair in zip(bodies, actual) if pair[1] != parse_with_stdlib(pair[0])
    ] == []


def test_notification_parsing_matches_stdlib(spark):
    rng = random.Random(12)

    def make_record():
        key = rng.choice(["raw-reviews/a+b.json", "logs/%7B", '{"a,', "", None])
        return {
            "s3": {"bucket": {"name": "lake"}, "object": {"key": key, "size": 1}},
            "n": [1],
        }

    events = (
        {"Records": [make_record() for _ in range(n % 4)], "id": [n]}
        for n in range(5000)
    )
    payloads = [make_fuzzed_json(rng, event) for event in events]
    expected_records, expected_reasons = [], []
    for delivery_id, event in enumerate(map(loaded, payloads)):
        records = get_nested_field(event, "Records")
        objects = [
            (
                get_nested_field(record, "s3", "bucket", "name"),
                get_nested_field(record, "s3", "object", "key"),
            )
            for record in (records if isinstance(records, list) else [])
        ]
        expected_records += [
            (delivery_id, position, bucket, unquote_plus(key))
            for position, (bucket, key) in enumerate(objects, 1)
            if None not in (bucket, key)
        ]
        bucket, key = objects[0] if objects else (None, None)
        error_flags = {
            "not_json": not isinstance(event, dict),
            "no_records": not objects,
            "no_bucket": bucket is None,
            "no_key": key is None,
        }
        expected_reasons.append(next(filter(error_flags.get, error_flags), None))
    df = create_df(
        spark,
        NOTIFICATIONS,
        [(n, timestamp_at(0), text) for n, text in enumerate(payloads)],
    )
    routed = collect_rows(
        notifications.route(df).select("delivery_id", "reason", "payload")
    )
    assert [row for row in routed if row[1] != expected_reasons[row[0]]] == []
    assert (
        collect_rows(notifications.explode_records(df).drop("is_raw"))
        == expected_records
    )


class ReferenceReviewParser(HTMLParser):
    """Extract each review container's rating ``label`` and ``text`` from well-formed HTML."""

    def __init__(self):
        super().__init__()
        self.containers, self.roles = [], []

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "meta", "img"):
            self.handle_data("\n" * (tag == "br"))
            return
        attributes, role = dict(attrs), None
        container = self.containers[-1] if "container" in self.roles else {}
        if tag == "article" and "css-15m2bcr" in attributes.get("class", "").split():
            role = "container"
            self.containers.append({})
        elif (tag, attributes.get("data-testid")) == ("div", "icnStarRating"):
            container.setdefault("label", attributes.get("aria-label") or "")
        elif (tag, attributes.get("data-unify")) == (
            "p",
            "Typography",
        ) and "container" in self.roles:
            role = "paragraph"
        elif (tag, attributes.get("data-testid")) == ("span", "lblItemUlasan"):
            if "paragraph" in self.roles and "text" not in container:
                role, container["text"] = "text", ""
        self.roles.append(role)

    def handle_endtag(self, tag):
        if tag not in ("br", "meta", "img"):
            self.roles.pop()

    def handle_data(self, data):
        if "text" in self.roles:
            self.containers[-1]["text"] += data


def test_sample_page_parsing_matches_reference_parser(spark, data_root):
    location = REVIEW_PAGES.location(f"{data_root}/sf0.01")
    expected = set()
    for page in pq.read_table(location).to_pylist():
        parser = ReferenceReviewParser()
        parser.feed(page["html"] or "")
        for position, container in enumerate(parser.containers, 1):
            if container.keys() == {"label", "text"}:
                rating_match = re.search("[0-9]+", container["label"])
                review = (
                    int(rating_match[0]) if rating_match else None,
                    container["text"].strip(),
                )
                expected.add((page["run_id"], page["page_no"], position, *review))
    assert collect_rows(
        pages.extract_reviews(REVIEW_PAGES.read(spark, location))
    ) == sort_rows(expected)
