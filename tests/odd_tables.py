"""Small tables of boundary cases. All of it is made up, and much is broken on purpose."""

import json

from starsift.functions.prompts import ERROR_PREFIX
from starsift.sources import tables
from tests.helpers import (
    timestamp_at,
    make_review_json,
    make_page_html,
    make_notification_payload,
    make_review_rows,
)

SECONDS_PER_DAY = 86_400
SHARED_REVIEW_TEXT = "barang sampai dengan selamat dan sesuai pesanan"
PRODUCT_NAMES = ["soap", "Soap", "a b+c", ""]

_MANY_WORDS = [a + b + c for a in "klmnopq" for b in "aeiouy" for c in "rstvwx"]
_REVIEWS = make_review_rows(
    [
        ("soap", "5", "Wangi enak, wangi segar!"),
        ("soap", "3", "biasa saja yg2"),
        ("soap", None, "kemasan\nrusak café wangi"),
        ("soap", "4", "don't 100% OK \n ok"),
        ("soap", "1", ""),
        ("soap", "abc", None),
        ("soap", "3.9", "Tidak  jelek, tidak yang jelek"),
        ("soap", None, "\xa0mantap\x1f"),
        ("soap", "5", "mantap"),
        ("wordless", "5", "yang dan itu 123"),
        (
            "capped",
            "+5",
            " ".join(["bagus"] * 11 + ["murah"] * 10 + ["baguss bagusss baguss"]),
        ),
        ("capped", "99", "  ".join(_MANY_WORDS)),
        *((name, "2", SHARED_REVIEW_TEXT) for name in PRODUCT_NAMES),
        *(("late", "1" if n % 2 else "5", f"kurir telat {'x' * n}") for n in range(10)),
    ]
)
_LATER_REVIEWS = [
    (
        100 + 3 * week + n,
        "late",
        timestamp_at(7 * SECONDS_PER_DAY * week - n),
        "1",
        "kurir telat sekali",
    )
    for week in (1, 5, 6, 13)
    for n in range(3)
]

_UPLOADS = [
    (
        "lake",
        "raw-reviews/soap.json",
        100,
        make_review_json((5, "wangi"), (1, "wangi"), (None, "bocor")),
    ),
    (
        "lake",
        "raw-reviews/soap.json",
        300,
        make_review_json((5, "wangi"), (None, "bocor"), (3, None)),
    ),
    ("lake", "raw-reviews/soap.json", 200, make_review_json(("4.5", "wangi"), (2, ""))),
    (
        "lake",
        "raw-reviews/soap.json",
        300,
        make_review_json((5, "wangi"), (None, "bocor")),
    ),
    ("lake", "raw-reviews/soap.json", 4000, make_review_json((5, "cut off"))[:-3]),
    ("lake", "raw-reviews/old/soap.json", 150, "[{}]"),
    (
        "lake",
        "raw-reviews/a b+c.json",
        3599,
        make_review_json((4.5, "murah é"), ("x", "123")),
    ),
    ("lake", "raw-reviews/slow.json", 0, make_review_json((1, "lambat"))),
    ("stage", "raw-reviews/soap.json", 100, make_review_json((3, "biasa"))),
    ("lake", "raw-reviews/", 1, make_review_json((5, "no name"))),
    ("lake", "raw-reviews/empty.json", 1, " [ ] "),
    ("lake", "raw-reviews/blank.json", 1, "\n"),
    ("lake", "raw-reviews/null.json", 1, None),
    ("lake", "raw-reviews/mixed.json", 1, "[{}, 1]"),
    ("lake", "Raw-Reviews/other.json", 1, make_review_json((5, "skipped"))),
]

_SOAP_PAYLOAD = make_notification_payload("raw-reviews/soap.json")
_PAYLOADS = [
    (50, _SOAP_PAYLOAD),
    (100, _SOAP_PAYLOAD),
    (
        1300,
        make_notification_payload("raw-reviews%2Fsoap.json", "raw-reviews/second.json"),
    ),
    (700, make_notification_payload("raw-reviews/soap.json", eTag="new")),
    (1900.000001, _SOAP_PAYLOAD),
    (4000, _SOAP_PAYLOAD),
    (1000, make_notification_payload("raw-reviews/old/soap.json")),
    (200, make_notification_payload("raw-reviews/soap.json", bucket="stage")),
    (7199, make_notification_payload("raw-reviews/a+b%2Bc.json")),
    (3600.000001, make_notification_payload("raw-reviews/slow.json")),
    (5, make_notification_payload("raw-reviews/5%+cr%E8me.json")),
    (5, make_notification_payload("raw-reviews/")),
    (5, make_notification_payload("raw-reviews/empty.json")),
    (3600, make_notification_payload("summaries/soap.json", "raw-reviews/soap.json")),
    *(
        (9, malformed)
        for malformed in (
            None,
            "",
            "null",
            "{}",
            f"[{_SOAP_PAYLOAD}]",
            _SOAP_PAYLOAD + "}",
            _SOAP_PAYLOAD[:-1],
        )
    ),
    *(
        (9, f'{{"Records": {records}}}')
        for records in ("[]", "null", "7", '"[]"', '{"s3": {}}')
    ),
    (9, _SOAP_PAYLOAD.replace("Records", "records")),
    (9, _SOAP_PAYLOAD.replace("[", "[null, 1, [], ")),
    (9, _SOAP_PAYLOAD.replace("]", ', "junk"]')),
    (9, '{"Records": [{"s3": {"bucket": "lake", "object": {"key": "k"}}}]}'),
    (9, '{"Records": [{"s3": {"object": ["k"], "bucket": {"name": "lake"}}}]}'),
    (9, make_notification_payload(None)),
    (
        9,
        make_notification_payload("logs/a").replace(
            '{"s3"', '{"twice": 1, "twice": 2, "s3"'
        ),
    ),
    (9, json.dumps({"Records": [json.dumps(json.loads(_SOAP_PAYLOAD)["Records"][0])]})),
]

_URLS = [
    "https://h/north/soap/review",
    "https://h/south/soap/review/",
    "h/north/soap/review",
    "https://h/north/soap/review",
    "https://h",
    "soap",
    "https://h//a b+c/review?x=1",
]
_PAGES = [
    (1, 1, make_page_html((1, "replaced by a later run"))),
    (2, 3, make_page_html((5, "wangi"), (4, "Wangi"), (2, ""))),
    (
        2,
        1,
        make_page_html(
            (None, "wangi"), (5, " wangi "), (1, "bocor &amp; bau"), next_button=""
        ),
    ),
    (3, 1, None),
    (5, 1, make_page_html((5, "no product"))),
    (6, 1, make_page_html((3, "biasa"), next_button="")),
    (7, 1, make_page_html((5, "murah"), next_button="")),
    (7, 2, make_page_html()),
    (99, 1, make_page_html((5, "unknown run"))),
]

_REPLIES = [
    (1, "soap", "Pros", timestamp_at(0), 10, "* older", None),
    (
        2,
        "soap",
        "Pros",
        timestamp_at(0),
        30,
        "\n* **Scent**\r\n\n  * Price* ",
        "ignored",
    ),
    (3, "soap", "Cons", timestamp_at(0), None, "* Leaks", None),
    (
        4,
        "soap",
        "Cons",
        timestamp_at(SECONDS_PER_DAY - 1),
        None,
        None,
        "503 *busy*\nlater",
    ),
    (5, "capped", "Pros", timestamp_at(SECONDS_PER_DAY), 20, "**", None),
    (6, "a b+c", "Pros", timestamp_at(SECONDS_PER_DAY), 20, None, None),
]

_ERROR_LINES = [ERROR_PREFIX + "429"]
_SUMMARIES = [
    (
        "soap",
        "2025-03-03T00:05:00",
        (["wangi", None, "z", "z"], None, []),
        (_ERROR_LINES, _ERROR_LINES),
    ),
    (
        "a b+c",
        "2025-03-03T00:59:58.999999",
        None,
        (_ERROR_LINES, [None, *_ERROR_LINES]),
    ),
    ("slow", "2025-02-30T00:00:00", ([], ["lambat"], None), None),
    (
        "empty",
        None,
        (["ok", "both"], ["bad", "both"], []),
        (["", "OK, bad both x"], [None]),
    ),
]

EDGE_CASE_TABLES = {
    tables.RAW_REVIEWS: _REVIEWS + _LATER_REVIEWS + _REVIEWS[:1] + _LATER_REVIEWS[:1],
    tables.RAW_FILES: [
        (n, bucket, key, timestamp_at(seconds), body)
        for n, (bucket, key, seconds, body) in enumerate(_UPLOADS, 1)
    ],
    tables.NOTIFICATIONS: [
        (n, timestamp_at(seconds), payload)
        for n, (seconds, payload) in enumerate(_PAYLOADS, 1)
    ]
    * 2,
    tables.SCRAPE_RUNS: [
        (n, url, timestamp_at(n // 2)) for n, url in enumerate(_URLS, 1)
    ],
    tables.REVIEW_PAGES: [
        (run_id, page_no, timestamp_at(SECONDS_PER_DAY - page_no), html)
        for run_id, page_no, html in _PAGES + _PAGES[1:4]
    ],
    tables.MODEL_REPLIES: _REPLIES + _REPLIES[1:4],
    tables.STORED_SUMMARIES: [
        (f"s3://lake/summaries/{name}.json", name, *rest) for name, *rest in _SUMMARIES
    ],
    tables.STOP_LISTS: [("wide", w) for w in ("wangi", "wangi", "Enak", "", None)]
    + [("x", "ok")],
}
