"""Tokenize an HTML page into block elements and the text runs between them.

Token IDs depend on the path from the root, so the same tag or text under a different path gets a
different ID. Inline elements produce no tokens; their text is part of the enclosing text run.
"""

import html
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from itertools import zip_longest
from typing import NamedTuple

import xxhash

ROOT = 0

# Token kinds.
TEXT, HEADLINE, PROSE, SECTION, NAMED_BOX, PLAIN_BOX = range(6)

# Content hints inferred from an element's markup. FURNITURE marks boilerplate.
NO_HINT, FURNITURE, HEADER, MAIN, ARTICLE = range(5)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?:0+(?=\d)|([1-9]\d{8,}))")

# HTML tags grouped by role. Any other tag is treated as inline.
_BREAK_TAGS = {"html", "head", "body", "br", "hr"}
_IGNORED_TAGS = {
    "button",
    "select",
    "svg",
    "noscript",
    "template",
    "iframe",
    "object",
    "video",
    "audio",
}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary"
    " table caption thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "header",
    "td",
    "center",
    "fieldset",
    "hgroup",
}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Inline elements that are tracked only when hidden or marked as ads, so their text can be skipped.
_INLINE_TAGS = {"span", "ins", "small"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or ARIA role that indicate boilerplate.
_ADVERT_WORDS = {
    "ad",
    "ads",
    "advert",
    "adverts",
    "advertisement",
    "promo",
    "sponsor",
    "sponsored",
}
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies foot footer login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup related replies reply share sharing side sidebar signup social subscribe"
    " toolbar widget".split()
)


class Token(NamedTuple):
    """An element or text run. ``owner`` is the index of the parent element's token."""

    id: int
    owner: int
    kind: int
    hint: int = NO_HINT
    text: str = ""
    link_chars: int = 0


class HtmlTokenizer:
    """HTML tokenizer that caches tag classifications and tolerates malformed markup."""

    def __init__(self) -> None:
        self._describe = lru_cache(maxsize=1 << 14)(_describe)

    def tokens(self, page: str) -> list[Token]:
        """Return the root token followed by the page's tokens in document order."""
        parser = _PageParser(self._describe)
        parts = _MARKUP.split(page)
        for text, closing_slash, tag, attributes in zip_longest(
            *(parts[i::5] for i in (0, 2, 3, 4))
        ):
            if text:
                parser.add_text(text)
            if closing_slash:
                parser.close(tag.lower())
            elif tag:
                parser.open(tag.lower(), attributes)
        parser.end_run()
        return parser.tokens


class _PageParser:
    """Single-page parser that tracks open elements and buffers the current text run."""

    def __init__(
        self, describe: Callable[[int, str, str], tuple[int, int, int]]
    ) -> None:
        self.tokens = [Token(ROOT, 0, NAMED_BOX)]
        self._describe = describe
        # Stack of open elements as (tag, index of the token that owns the element's text).
        self._stack, self._n_open = [("", 0)], Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._n_silent = 0

    def add_text(self, text: str) -> None:
        """Buffer the text between two tags, unless it is inside a skipped element."""
        if not self._n_silent:
            self._run.append(_decode_entities(text) if "&" in text else text)
            if self._in_link:
                self._link_chars += len(self._run[-1])

    def open(self, tag: str, attributes: str) -> None:
        """Handle a start tag."""
        if (
            self._stack[-1][0] in _INLINE_TAGS
            and tag in _BLOCK_TAGS
            and self._n_open["p"]
        ):
            self.close("p")
        if tag in _BLOCK_TAGS and not self._n_silent:
            self.end_run()
            while self._stack[-1][0] == "p" or self._stack[-1][0] in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self._leave()
            parent_index = self._stack[-1][1]
            token_id, kind, hint = self._describe(
                self.tokens[parent_index].id, tag, attributes
            )
            self._enter(tag, len(self.tokens))
            self.tokens.append(Token(token_id, parent_index, kind, hint))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self.end_run()
        elif self._is_followed(tag, attributes) and not attributes.endswith("/"):
            self._enter(tag, self._stack[-1][1])

    def close(self, tag: str) -> None:
        """Handle an end tag, also closing any unclosed descendants."""
        if tag in _HEADING_TAGS and self._stack[-1][0] in _HEADING_TAGS:
            tag = self._stack[-1][0]
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._n_open[tag]:
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_run()

    def end_run(self) -> None:
        """Flush the text buffer, emitting a token unless the text is blank."""
        if self._run:
            if text := " ".join("".join(self._run).split()):
                parent_index = self._stack[-1][1]
                link_chars = min(self._link_chars, len(text))
                token_id = _child_id(self.tokens[parent_index].id, text)
                self.tokens.append(
                    Token(token_id, parent_index, TEXT, NO_HINT, text, link_chars)
                )
            self._run, self._link_chars = [], 0

    def _is_followed(self, tag: str, attributes: str) -> bool:
        if tag not in _INLINE_TAGS:
            return tag in _IGNORED_TAGS or tag in _BLOCK_TAGS
        _, _, hint = self._describe(ROOT, tag, attributes)
        return hint == FURNITURE or self._n_open[tag] > 0

    def _enter(self, tag: str, owner_index: int) -> None:
        self._stack.append((tag, owner_index))
        self._n_open[tag] += 1
        self._n_silent += tag in _IGNORED_TAGS or tag in _INLINE_TAGS

    def _leave(self) -> str:
        if not self._n_silent:
            self.end_run()
        tag, _ = self._stack.pop()
        self._n_open[tag] -= 1
        self._n_silent -= tag in _IGNORED_TAGS or tag in _INLINE_TAGS
        return tag


def _decode_entities(text: str) -> str:
    """Unescape HTML, first shortening numeric references to stay within Python's int digit limit."""
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(
            lambda match: "&#65533" if match[1] else "&#", text
        )
    return html.unescape(text)


def _child_id(parent: int, name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent) >> 1


def _describe(parent: int, tag: str, attributes: str) -> tuple[int, int, int]:
    """Return an element's ID, kind and hint, ignoring digits (instance numbers) in its name."""
    attrs = {
        match[0].lower(): "".join(match[1:]) for match in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    # Most boilerplate keywords mean something else on inline tags, e.g. "comment" in a code listing.
    keywords = _ADVERT_WORDS if tag in _INLINE_TAGS else _BOILERPLATE_WORDS
    if is_hidden or tag in _BOILERPLATE_TAGS or words & keywords:
        hint = FURNITURE
    elif tag == "header" or "header" in words:
        hint = HEADER
    elif tag == "article":
        hint = ARTICLE
    else:
        hint = MAIN if tag == "main" or attrs.get("role") == "main" else NO_HINT

    name = re.sub(r"\d+", "", next(iter(names.split()), ""))
    if tag in _PROSE_TAGS:
        kind = HEADLINE if tag == "h1" else PROSE
    elif tag == "section":
        kind = SECTION
    else:
        kind = NAMED_BOX if name else PLAIN_BOX
    return _child_id(parent, f"\n{tag} {name} {hint}"), kind, hint
