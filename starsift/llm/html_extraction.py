"""Extract the main text of web pages using a template inferred from all pages of each host.

The first pass counts the tokens on every page, and Spark aggregates the counts into one occurrence
vector per host and token. Only recurring tokens reach the task that infers a host's template, so
that task costs no more for a host with a third of all pages than for a small one. The second pass
extracts the text in the template's slots. See ``html_templates`` for the algorithm.
"""

from collections.abc import Iterator
from dataclasses import fields
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, xxhash64

from starsift.llm import frames, html_templates
from starsift.llm.html_templates import Template, TokenStats
from starsift.llm.html_tokens import ROOT, HtmlTokenizer
from starsift.llm.url_rules import extract_host
from starsift.operators.skew import join_lookup, look_up_by_weight
from starsift.scratch import checkpoint

_TOKEN_KEY_COLUMNS = ("id", "parent", "kind", "hint")
_SUM_COLUMNS = ("count", "place", "chars", "link_chars")
_OCCURRENCE_SCHEMA = (
    "site long, page long, id long, parent long, kind int, hint int, count int, place int,"
    " chars int, link_chars int"
)


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_page_fraction: float = 0.02
) -> DataFrame:
    """Return the inferred ``template`` and ``n_pages`` per host, keyed by the host hash ``site``.

    A token is recurring if it appears on at least ``min_pages`` pages and on at least
    ``min_page_fraction`` of its host's pages. Hosts below ``min_pages`` get no template.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.ColumnBatch]:
        tokenizer = HtmlTokenizer()
        column_names = _TOKEN_KEY_COLUMNS + _SUM_COLUMNS
        for batch in frames.split_batches(batches, "html"):
            page_stats = [
                html_templates.compute_page_stats(tokenizer.tokens(html))
                for html in batch["html"].tolist()
            ]
            get_values = attrgetter(*column_names)
            table = np.array(
                [get_values(entry) for page in page_stats for entry in page], np.int64
            )
            sizes = [len(page) for page in page_stats]
            page_keys = {
                name: np.repeat(batch[name].to_numpy(), sizes)
                for name in ("site", "page")
            }
            yield page_keys | dict(zip(column_names, table.T.copy()))

    def infer_site_template(tokens: pa.Table) -> pa.Table:
        columns = (tokens[field.name].to_pylist() for field in fields(TokenStats))
        template = html_templates.infer_template(map(TokenStats, *columns))
        return pa.table(
            {
                "site": tokens["site"][:1],
                "n_pages": tokens["site_pages"][:1],
                "template": [template.to_json()],
            }
        )

    keyed_df = pages.select(
        _site_hash().alias("site"),
        xxhash64("url", "html").alias("page"),
        frames.sanitize_text("html"),
    )
    token_stats_df = checkpoint(
        frames.map_partitions(keyed_df, _OCCURRENCE_SCHEMA, count_tokens)
        .groupBy("site", *_TOKEN_KEY_COLUMNS)
        .agg(
            # Order-independent hash: identical per-page counts produce the same sum.
            F.sum(F.hash("page", "count")).alias("vector"),
            count("*").alias("n_pages"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            (F.min("count") == F.max("count")).alias("has_fixed_count"),
        )
        .filter(col("n_pages") >= min_pages)
    )
    page_counts_df = token_stats_df.filter(col("id") == ROOT).select(
        "site", col("n_pages").alias("site_pages")
    )
    return (
        join_lookup(token_stats_df, page_counts_df, ["site"], "inner")
        .filter(col("n_pages") >= min_page_fraction * col("site_pages"))
        .groupBy("site")
        .applyInArrow(infer_site_template, "site long, n_pages long, template string")
    )


def extract(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add the main ``text`` and a ``by_template`` flag to each page (``url``, ``html``).

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and user comments. HTML entities are decoded, whitespace within a block is collapsed to a single
    space, and blocks are joined with newlines.

    If the host has no template or the page fills none of its slots, extraction falls back to the
    page's own structure and ``by_template`` is false. Null or empty HTML produces an empty text,
    and pages without a host are treated as one site. An article duplicated across many pages under
    the same headline is extracted from each of them. All rows and other columns are preserved;
    existing ``text`` and ``by_template`` columns are overwritten.
    """

    def extract_main_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = HtmlTokenizer()
        parse_template = lru_cache(maxsize=1024)(Template.from_json)
        for html_batch, template_batch in batches:
            texts, by_template = [], []
            for page, template in zip(html_batch, template_batch):
                tokens = tokenizer.tokens(page.as_py())
                blocks = template.is_valid and parse_template(template.as_py()).extract(
                    tokens
                )
                texts.append(
                    "\n".join(blocks or html_templates.extract_single_page(tokens))
                )
                by_template.append(bool(blocks))
            columns = [pa.array(texts, pa.string()), pa.array(by_template, pa.bool_())]
            yield pa.StructArray.from_arrays(columns, ["text", "by_template"])

    templates = infer_templates(pages) if templates is None else templates
    site_col, weight_col, template_col, result_col = (
        frames.unique_column_name(pages, name)
        for name in ("site", "weight", "template", "found")
    )
    lookup_df = templates.select("site", "n_pages", "template").toDF(
        site_col, weight_col, template_col
    )
    extract_udf = arrow_udf(
        extract_main_text, "text string, by_template boolean"
    ).asNondeterministic()
    return (
        look_up_by_weight(
            pages.withColumn(site_col, _site_hash()), lookup_df, [site_col], weight_col
        )
        .withColumn(result_col, extract_udf(frames.sanitize_text("html"), template_col))
        .withColumns({name: col(result_col)[name] for name in ("text", "by_template")})
        .drop(site_col, weight_col, template_col, result_col)
    )


def _site_hash() -> Column:
    return xxhash64(extract_host(col("url").cast("string")))
