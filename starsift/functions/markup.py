"""Regex-based HTML extraction that keeps whole pages in the JVM.

The patterns parse tags one attribute at a time, so matching is unaffected by attribute order,
quoting, the case of names, and attribute values that resemble markup.
"""

import html
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_REST_OF_TAG = r"""(?>[^>=]*)(?:=\s*(?:"[^"]*"|'[^']*'|)[^>=]*)*+>"""
_ANY_TAG = rf"<(?:/?[A-Za-z]{_REST_OF_TAG}|[!?][^>]*+>)"
_HIDDEN_CONTENT = (
    rf"(?s)<(?:!--.*?(?:-->|\z)|(?i:(script|style){_TAG_NAME_END}.*?(?:</\1\s*+>|\z)))"
)

# An empty comment that replaces removed markup, so the text on either side isn't merged.
_PLACEHOLDER_TAG = "<!>"


@dataclass(frozen=True)
class Selector:
    """Selects ``tag`` elements whose ``attribute`` equals (for ``class``, includes) ``value``."""

    tag: str
    attribute: str
    value: str


def strip_hidden_content(page: Column | str) -> Column:
    """Blank out comments, scripts and styles. Apply this before the module's other functions."""
    return regexp_replace(page, _HIDDEN_CONTENT, _PLACEHOLDER_TAG)


def extract_all_inner_html(fragment: Column | str, selector: Selector) -> Column:
    """Return the inner HTML of every matching element in document order, at any nesting depth.

    An unclosed element extends to the end of the fragment.
    """
    tag = selector.tag
    fast_path_pattern = f"{_start_tag_pattern(selector)}(?=({_skip_to_tag_pattern(tag)}(?:<(?i:{tag}))?))"

    def has_nested_tag(content: Column) -> Column:
        return lower(right(content, lit(len(tag) + 1))) == f"<{tag.lower()}"

    # The next tag with the same name is usually the end tag, so depth tracking is rarely needed.
    def resolve_nesting(matches: Column) -> Column:
        return when(
            exists(matches, has_nested_tag), _extract_by_depth(fragment, selector)
        ).otherwise(matches)

    return _let(regexp_extract_all(fragment, lit(fast_path_pattern)), resolve_nesting)


def extract_first_inner_html(
    fragment: Column | str, outer: Selector, inner: Selector
) -> Column:
    """Return the inner HTML of the first ``inner`` match within any ``outer`` match, or null."""
    matches = transform(
        extract_all_inner_html(fragment, outer),
        lambda parent: extract_all_inner_html(parent, inner),
    )
    return get(flatten(matches), 0)


def extract_first_tag(fragment: Column | str, selector: Selector) -> Column:
    """Return the start tag of the first matching element, or null if there is no match."""
    return get(regexp_extract_all(fragment, lit(_start_tag_pattern(selector)), 0), 0)


def attribute(start_tag: Column | str, name: str) -> Column:
    """Return an attribute's raw, unquoted value: '' if it has no value, null if it is absent."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    pattern = rf"\A<[^\s/>]++{_attribute_prefix_pattern(name)}{value_pattern}"
    return get(regexp_extract_all(start_tag, lit(pattern)), 0)


def strip_tags(content: Column | str) -> Column:
    """Replace ``br`` with a newline and other tags with placeholders, ready for :func:`decode`."""
    with_newlines = regexp_replace(
        content, f"<(?i:br){_TAG_NAME_END}{_REST_OF_TAG}", "\n"
    )
    return regexp_replace(with_newlines, _ANY_TAG, _PLACEHOLDER_TAG)


def decode(text: Column) -> Column:
    """Convert tag-stripped markup to plain text, decoding entities such as ``&amp;`` once.

    Only the few values containing an ampersand are sent to Python, which has the full entity table.
    """
    unescape_udf = arrow_udf(_unescape, StringType())
    return coalesce(
        unescape_udf(when(text.contains("&"), text)),
        replace(text, lit(_PLACEHOLDER_TAG)),
    )


def _unescape(texts: pa.Array) -> pa.Array:
    split_texts = (
        text.split(_PLACEHOLDER_TAG) for text in texts.drop_null().to_pylist()
    )
    decoded = pa.array(
        ("".join(map(html.unescape, parts)) for parts in split_texts), texts.type
    )
    return pc.replace_with_mask(texts, texts.is_valid(), decoded)


def _attribute_prefix_pattern(name: str) -> str:
    name_pattern = rf"[\s/]*+(?i:{re.escape(name)})(?=[\s/>=])"
    return f"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _start_tag_pattern(selector: Selector) -> str:
    value = re.escape(selector.value)
    if selector.attribute == "class":
        quoted_patterns = [
            rf"{q}(?:[^{q}]*?\s)??{value}(?:\s[^{q}]*+)?{q}" for q in "\"'"
        ]
    else:
        quoted_patterns = [f"{q}{value}{q}" for q in "\"'"]
    return (
        f"<(?i:{selector.tag}){_TAG_NAME_END}{_attribute_prefix_pattern(selector.attribute)}"
        rf"\s*+=\s*+(?:{'|'.join(quoted_patterns)}|{value}(?=[\s>])){_REST_OF_TAG}"
    )


def _skip_to_tag_pattern(tag: str) -> str:
    """Build a regex that matches everything up to the next start or end tag named ``tag``."""
    return f"(?:[^<]+|<(?!/?(?i:{tag}){_TAG_NAME_END})(?:[A-Za-z]{_REST_OF_TAG})?+)*+"


def _extract_by_depth(fragment: Column | str, selector: Selector) -> Column:
    """Fallback for :func:`extract_all_inner_html`: split before same-name tags and track depth."""
    name_pattern = f"(?i:{selector.tag}){_TAG_NAME_END}"
    start_pattern = rf"\A{_start_tag_pattern(selector)}"
    chunk_pattern = f"(?:<{name_pattern}(?:{_REST_OF_TAG})?+|</{name_pattern})?+{_skip_to_tag_pattern(selector.tag)}"

    def make_state(depth: Column, length: Column) -> Column:
        return struct(depth.alias("depth"), length.alias("length"))

    def update_state(acc: Column, chunk: Column) -> Column:
        delta = when(acc.depth == 0, 0).when(chunk.startswith("</"), -1).otherwise(1)
        return make_state(
            acc.depth + delta, acc.length + (acc.depth + delta > 0).cast("int")
        )

    def extract_elements(chunks: Column) -> Column:
        def extract_element(first_chunk: Column, index: Column) -> Column:
            remaining = F.slice(chunks, index + 2, size(chunks))
            length = aggregate(
                remaining, make_state(lit(1), lit(1)), update_state
            ).length
            element_html = array_join(F.slice(chunks, index + 1, length), "")
            return when(
                first_chunk.rlike(start_pattern),
                regexp_replace(element_html, start_pattern, ""),
            )

        return F.filter(transform(chunks, extract_element), isnotnull)

    return _let(regexp_extract_all(fragment, lit(chunk_pattern), 0), extract_elements)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]
