"""Tests that HTML extraction returns exactly the article text from synthetic site layouts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import html_extraction
from starsift.llm.html_templates import Template, extract_single_page
from starsift.llm.html_tokens import HtmlTokenizer
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import generate_sentences, generate_words

PAGES_SCHEMA = "page_id long, url string, html string"

# Maps each site to its (page, paragraph, comment) HTML templates.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{links}</nav></header><div class='cookie-notice'>{notice}</div>"
        "<main><article><h1>{title}</h1>{body}<div class='ad'>{advert}</div></article>"
        "<section id='comments'><h2>Comments</h2>{comments}<form><p>Your name<input></form>"
        "</section></main><aside><p>{teaser}</p></aside><footer>{notice}</footer>",
        "<p>{}</p>",
        "<article><b>{}</b><p>{}</p></article>",
    ),
    "nameless": (
        "<div class=k1>{links}</div><div class=x><p>{notice}</div><div class=w><div class=q>"
        "<h1>{title}</h1>{body}<p>{notice}</p><ul class=z>{links}</ul></div>"
        "<div class=r><h3>What you say</h3>{comments}</div></div><div class=s><p>{teaser}</div>"
        "<div class=t>{advert}</div>",
        "<p>{}",
        "<div class=c><div class=u>{}</div><p>{}</p></div>",
    ),
    "divs": (
        "<div id=top>{links}</div><div id=page><h1>{title}</h1><div id=post-{n}>{body}</div>"
        "{comments}</div><div id=end>{notice} {n}</div>",
        "<div>{}</div>",
        "<div class=entry><div class=who>{}</div><div class=what>{}</div></div>",
    ),
    "table": (
        "<table><tr><td>{links}</td><td><h1>{title}</h1>{body}</td><td>{advert}</td></tr>"
        "<tr><td>{notice}</td></tr></table>{comments}",
        "{}<br><br>",
        "<div class=comment>{} {}</div>",
    ),
    "sections": (
        "<ul>{links}</ul><article><header><h1>{title}</h1><p>By {advert}</p></header>{body}"
        "{comments}</article><div>{notice}</div>",
        "<section><p>{}</p></section>",
        "<div class='comment'><h4>{}</h4><p>{}</p></div>",
    ),
    "wrapped": (
        "<div class=m>{links}</div><div class=n><h1>{title}</h1>{body}</div>"
        "<div class=o><ol>{comments}</ol></div>",
        "<div><p>{}</p></div>",
        "<li><b>{}</b> {}",
    ),
    "inline-comments": (
        "<div>{links}</div><div class=a><h1>{title}</h1>{body}{comments}</div><div>{notice}</div>",
        "<p><span>{}</span></p>",
        "<div class=b><h5>{}</h5><p>{}</p></div>",
    ),
}


def generate_site_page(rng, site, page_id):
    """Generate a page in the site's layout and return its HTML and expected article text."""
    page_template, paragraph_template, comment_template = LAYOUTS[site]

    def generate_text(n_sentences):
        return " ".join(generate_sentences(rng, n_sentences))

    title = generate_text(1)
    paragraphs = [generate_text(rng.randint(3, 6)) for _ in range(rng.randint(1, 7))]
    html = page_template.format(
        n=page_id,
        title=title,
        body="".join(map(paragraph_template.format, paragraphs)),
        comments="".join(
            comment_template.format(generate_text(1), generate_text(3))
            for _ in range(rng.randrange(9))
        ),
        links="".join(
            f"<li><a href='/{w}'>{w}</a></li>" for w in generate_words(rng, 8)
        ),
        notice="We use what you read to choose what else we show you on all of these pages.",
        advert=generate_text(1),
        teaser=generate_text(2),
    )
    head = (
        "<!DOCTYPE html><head><title>t</title><script>if (a<b) x='</p>'</script></head>"
    )
    return f"{head}<body>{html}", "\n".join([title, *paragraphs])


def alone(html):
    return "\n".join(extract_single_page(HtmlTokenizer().tokens(html)))


@pytest.mark.parametrize("host", ["{}.test", "all-in-one.test"])
def test_extracts_articles_from_every_layout(spark, many_partitions, host):
    rng = random.Random(1)
    sites = [site for site in LAYOUTS for _ in range(40)] + ["nameless"] * 100
    generated = [
        generate_site_page(rng, site, page_id) for page_id, site in enumerate(sites)
    ]
    pages = [
        (n, f"https://{host.format(sites[n])}/{n}", html)
        for n, (html, _) in enumerate(generated)
    ]
    result_df = html_extraction.extract(
        spark.createDataFrame(pages, PAGES_SCHEMA).repartition(3)
    )
    texts = collect_rows(result_df.filter("by_template").select("page_id", "text"))
    assert len(texts) == len(sites)
    assert {sites[n]: text for n, text in texts if text != generated[n][1]} == {}


@pytest.mark.parametrize("n_copies", [20, 55])
def test_article_duplicated_within_host_is_not_treated_as_template(spark, n_copies):
    rng = random.Random(3)
    page_template = (
        "<div class=k><a href=/>Home</a></div><div class=q><h1>{}</h1><p>{}</p><p>{}</p>{quote}"
        "<div class=n>Tell your friends what you have read here.</div></div><div class=t>{n}</div>"
    )

    def generate_article(n_blocks):
        return [" ".join(generate_sentences(rng, 1 + 2 * n)) for n in range(n_blocks)]

    articles = [generate_article(4)] * n_copies + [
        generate_article(3) for _ in range(60 - n_copies)
    ]
    quotes = [
        "".join(map("<blockquote>{}</blockquote>".format, blocks[3:]))
        for blocks in articles
    ]
    pages = [
        (n, "x://a/", page_template.format(*articles[n], quote=quotes[n], n=n))
        for n in range(60)
    ]
    actual = collect_rows(
        html_extraction.extract(spark.createDataFrame(pages, PAGES_SCHEMA))
    )
    assert [row[3:] for row in actual] == [
        ("\n".join(blocks), True) for blocks in articles
    ]


def test_unique_class_names_fall_back_to_single_page_extraction(spark):
    rng = random.Random(2)
    class_names = generate_words(rng, 9)
    texts = generate_sentences(rng, 9)
    html = "<div class=m{0}><a href=/>Home</a></div><div class=t{0}><p>{1}</div><hr>Bye"
    pages = [(n, "x://a/", html.format(class_names[n], texts[n] * 3)) for n in range(9)]
    actual = collect_rows(
        html_extraction.extract(spark.createDataFrame(pages, PAGES_SCHEMA))
    )
    assert [row[3:] for row in actual] == [(text * 3, False) for text in texts]


def test_co_occurring_tokens_form_an_equivalence_class(spark):
    def make_page(n):
        entries = "".join(
            f"<dt>Term:</dt><dd>meaning {n} {k}</dd>" for k in range(n % 3 + 1)
        )
        return f"<div><h2>Glossary</h2><dl>{entries}</dl></div>"

    pages_df = spark.createDataFrame(
        [(n, "x://a/", make_page(n)) for n in range(9)], PAGES_SCHEMA
    )
    templates_df = html_extraction.infer_templates(pages_df)
    root, div, h2, title, dl, dt, label, dd, _ = (
        token.id for token in HtmlTokenizer().tokens(make_page(0))
    )
    classes = Template.from_json(templates_df.first().template).classes
    assert classes == [[root, div, h2, title, dl], [dt, label, dd]]
    unseen_pages = [
        (10, "x://a/", make_page(10)),
        (11, "x://a/", "<main>Another layout</main>"),
    ]
    result_df = html_extraction.extract(
        spark.createDataFrame(unseen_pages, PAGES_SCHEMA), templates_df
    )
    assert [row[3:] for row in collect_rows(result_df)] == [
        ("meaning 10 0\nmeaning 10 1", True),
        ("Another layout", False),
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b&nbsp;c </p><p></p><P>d<b>e</b>f", "a b c\ndef"),
        ("<p>&amp;lt; &#233;&#x41; &am<i></i>p; 1 < 2", "&lt; éA &amp; 1 < 2"),
        ("<p title='a>b'>x<!-- <p>no --></p><style>p{}</style><script>'<p>no", "x"),
        ("<p>a <svg><text>icon</text></svg>b<button>Like</button> c<br>d", "a b c\nd"),
        (
            "<nav>Home</nav><article></article><div class=ad>Buy</div><footer>Ours</footer>",
            "",
        ),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            f"<form><div id=text><p>{'word ' * 200}</div></form>",
            " ".join(["word"] * 200),
        ),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_single_page_extraction(html, text):
    assert alone(html) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <li> <td> <svg> </svg> <a\thref=x> <h1> </h2> <nav>"
            " <section> <!-- --> < > = \" ' &# x y".split(" ")
        )
    )
)
def test_malformed_html_yields_non_empty_normalized_lines(fragments):
    lines = alone("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    cases = [
        (None, None, None, ""),
        (1, "no host", "", ""),
        (
            2,
            "x://long/",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        *[(3, "x://copies/", "<nav>Home</nav><article><p>Same</article>", "Same")] * 6,
    ]
    pages_df = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    result_df = html_extraction.extract(
        pages_df.selectExpr("*", "1 AS text", "2 AS site")
    )
    assert collect_rows(result_df.select("page_id", "text", "site")) == sort_rows(
        (c[0], c[3], 2) for c in cases
    )
    assert html_extraction.extract(pages_df.limit(0)).isEmpty()
