"""Test review extraction on hand-written markup and on generated pages with known content."""

import html
import random

from starsift.functions.markup import Selector
from starsift.operators import pages
from starsift.sources.tables import REVIEW_PAGES
from tests.helpers import (
    make_review_html,
    timestamp_at,
    create_df,
    make_page_html,
    collect_rows,
)


def create_pages_df(spark, documents):
    return create_df(
        spark,
        REVIEW_PAGES,
        [(1, n, timestamp_at(0), d) for n, d in enumerate(documents, 1)],
    )


def extract_review_rows(spark, *documents):
    return [
        row[1:]
        for row in collect_rows(
            pages.extract_reviews(create_pages_df(spark, documents))
        )
    ]


def test_text_is_flattened_decoded_once_and_stripped(spark):
    cases = {
        "a<br>b<BR />c": "a\nb\nc",
        "a <span>b <span>c</span></span> <b>d</b>": "a b c d",
        "a<!-- </span></p> -->b": "ab",
        "&amp;lt; &lt;b&gt; &#x27;&#233;&hellip;": "&lt; <b> 'é…",
        "&am<!-- -->p;": "&amp;",
        "&nbsp; a  b\x1f\n": "a  b",
        "1 < 2 <3": "1 < 2 <3",
        '<b title="x > y">bold</b>': "bold",
        "<b title='</span>'>bold</b>": "bold",
        "": "",
    }
    rows = extract_review_rows(
        spark, *(make_review_html("bintang 5", content) for content in cases)
    )
    assert [row[-1] for row in rows] == list(cases.values())


def test_ignores_non_matching_and_incomplete_containers(spark):
    valid_html = make_review_html("bintang 4", "real")
    non_matching = [
        valid_html.replace("css-15m2bcr", "css-15m2bcr-ad"),
        valid_html.replace("class=", "data-class="),
        valid_html.replace('class="css-15m2bcr"', "title=' class=\"css-15m2bcr\"'"),
        valid_html.replace("article", "articles"),
        f"<!-- {valid_html} -->",
        f"<script>show('{valid_html}')</script>",
    ]
    incomplete = [
        valid_html.replace("icnStarRating", "icnStarRatingOld"),
        valid_html.replace("<p ", "<pre ").replace("</p>", "</pre>"),
        valid_html.replace("<span", "</p><span"),
        '<article class="css-15m2bcr"></article>'
        + valid_html.replace("article", "section"),
    ]
    assert extract_review_rows(
        spark, "".join(non_matching + incomplete) + valid_html
    ) == [(1, 5, 4, "real")]


def test_container_ends_at_matching_closing_tag(spark):
    outer_html = make_review_html("bintang 2", "outer").replace(
        "><div", "><article>advert</article><div"
    )
    nested_html = (
        outer_html.removesuffix("</article>")
        + make_review_html("bintang 1", "inner")
        + "</article>"
    )
    assert extract_review_rows(spark, nested_html) == [
        (1, 1, 2, "outer"),
        (1, 2, 1, "inner"),
    ]


def test_html_entity_in_label_is_not_parsed_as_rating(spark):
    assert extract_review_rows(spark, make_review_html("bintang&#160;4", "a")) == [
        (1, 1, 4, "a")
    ]


def test_long_texts_and_pages_are_not_truncated(spark):
    long_text = "kata <b>lagi</b> " * 20_000
    rows = extract_review_rows(
        spark,
        make_page_html((5, long_text)),
        make_page_html(*((4, f"t{n}") for n in range(3000))),
    )
    assert rows[0][-1] == ("kata lagi " * 20_000).strip()
    assert len(rows) == 3001


def test_only_disabled_attribute_disables_next_button(spark):
    cases = {
        "": True,
        ' class="not disabled"': True,
        ' aria-disabled="true"': True,
        " disabled": False,
        " DISABLED=false": False,
        " id='x'disabled/": False,
    }
    containers_df = pages.containers(
        create_pages_df(
            spark, [make_page_html(next_button=attributes) for attributes in cases]
        )
    )
    assert [
        row[1] for row in collect_rows(containers_df.select("page_no", "has_next"))
    ] == list(cases.values())


def test_supports_custom_page_layout(spark):
    layout = pages.PageLayout(container=Selector("li", "role", "review (new)"))
    document = make_review_html("bintang 3", "a").replace("article", "li")
    document = document.replace('class="css-15m2bcr"', 'role="review (new)"')
    assert collect_rows(
        pages.extract_reviews(create_pages_df(spark, [document]), layout)
    ) == [(1, 1, 1, 3, "a")]


def test_reviews_round_trip_through_generated_pages(spark):
    rng = random.Random(7)

    def render_element(tag, content, **attributes):
        attributes |= dict(rng.sample([("id", "a>b"), ("dir", "x=y"), ("lang", "")], 2))
        rendered_attrs = [
            f"{key.replace('_', '-')}{rng.choice(['=', ' = '])}{quote}{value}{quote}"
            for key, value in rng.sample(list(attributes.items()), len(attributes))
            for quote in [rng.choice(["'", '"'] + [""] * value.isalpha())]
        ]
        sep = rng.choice([" ", "\n\t"])
        return f"<{rng.choice([tag, tag.upper()])}{sep}{sep.join(rendered_attrs)}>{content}</{tag} >"

    def add_random_markup(text):
        if len(text) < 2:
            return html.escape(text).replace("\n", "<br>")
        split_index = rng.randrange(1, len(text))
        prefix_html = render_element(
            rng.choice(["span", "b"]), add_random_markup(text[:split_index])
        )
        return (
            prefix_html
            + rng.choice(["", "<!-- <p> -->"])
            + add_random_markup(text[split_index:])
        )

    documents, expected = [], []
    for page_no in range(1, 41):
        documents.append("")
        for position in range(1, rng.randrange(7)):
            text, stars = (
                "".join(rng.choices("ab <>&'\"\né", k=rng.randrange(12))),
                page_no % 6,
            )
            rating_html = render_element(
                "div", "", data_testid="icnStarRating", aria_label=f"bintang {stars}"
            )
            text_html = render_element(
                "span", add_random_markup(text), data_testid="lblItemUlasan"
            )
            paragraphs = [
                render_element("p", c, data_unify="Typography")
                for c in (text_html, "kemarin")
            ]
            classes = rng.choice(["css-15m2bcr", "a css-15m2bcr", "css-15m2bcr\nb"])
            content = "".join(rng.sample([rating_html, *paragraphs], 3))
            documents[-1] += render_element("article", content, **{"class": classes})
            expected.append((page_no, position, stars, text.strip()))
    assert extract_review_rows(spark, *documents) == expected


def test_deeply_nested_elements_are_not_truncated(spark):
    nested_html = "head " + "<span>" * 200 + "x" + "</span>" * 200 + " tail"
    wrapped_html = make_review_html("bintang 3", nested_html).replace(
        "><div", f">{'<article>' * 40}<div", 1
    )
    wrapped_html = wrapped_html.replace("</div>", f"</div>{'</article>' * 40}")
    unclosed_html = make_review_html("bintang 2", "a <span>b").replace("</span>", "")
    assert extract_review_rows(
        spark, make_review_html("bintang 5", nested_html) + wrapped_html + unclosed_html
    ) == [
        (1, 1, 5, "head x tail"),
        (1, 2, 3, "head x tail"),
        (1, 3, 2, "a b"),
    ]
