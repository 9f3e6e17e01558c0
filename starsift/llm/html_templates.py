"""Infer a site's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens with identical per-page counts come from the same part of the template and form a class. A
class is valid if it is nested within a single other class and its tokens appear in a consistent
order. The nested valid classes make up the template; any other text is data and fills the slot of
the nearest enclosing template element. The article is the subtree whose slots have the most text.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Container, Hashable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from starsift.llm import html_tokens as kinds
from starsift.llm.html_tokens import ROOT, TEXT, Token

# Score multipliers for text marked as boilerplate (menus, ads, etc.) and for text under a headline
# or in an article or main element. Even an empty article scores higher than incidental text.
_FURNITURE_WEIGHT, _ARTICLE_WEIGHT = 0.02, 3.0
_EMPTY_ARTICLE_CHARS, _EMPTY_PAGE_CHARS = 20, 5

# A site may have several layouts, whose bodies must score above this fraction of the best score.
# Pages with any other layout fall back to single-page extraction.
_MAX_LAYOUTS, _MIN_RIVAL_SHARE = 12, 0.2

# An element is excluded from the article if its ratio of link or recurring text exceeds the limit.
_MAX_LINK_SHARE, _MAX_STOCK_SHARE = 0.5, 0.8

# Text content elements, such as paragraphs and lists. All others are containers that group them.
_CONTENT_KINDS = (kinds.HEADLINE, kinds.PROSE)


@dataclass
class TokenStats:
    """Occurrence statistics for a token across the pages of a site.

    ``vector`` identifies its per-page counts, and ``place`` is the sum of its first position on
    each page. For an element, ``chars`` counts only the text directly inside it.
    """

    id: int
    parent: int
    kind: int
    hint: int
    vector: Hashable = 0
    n_pages: int = 1
    count: int = 0
    place: int = 0
    chars: int = 0
    link_chars: int = 0
    has_fixed_count: bool = False

    @property
    def occurrences(self) -> tuple:
        """Grouping key shared by tokens with identical per-page counts."""
        return self.vector, self.n_pages, self.count


@dataclass
class _Part:
    """A node in the template's element tree, with totals aggregated over its subtree.

    Its fields are the children in the same equivalence class, which always occur together with it.
    """

    token: TokenStats
    parent: "_Part | None"
    children: list["_Part"] = field(default_factory=list)
    n_fields: int = 0
    stock_chars: int = 0
    all_chars: int = 0
    all_link_chars: int = 0
    all_stock_chars: int = 0
    prose_chars: float = 0

    @property
    def repeats(self) -> bool:
        """Whether the element typically occurs more than once within its parent."""
        stats = self.token
        parent_stats = (self.parent or self).token
        return (
            stats.count / stats.n_pages
            >= 1.5 * parent_stats.count / parent_stats.n_pages
        )

    @property
    def is_paragraph(self) -> bool:
        """Whether the element acts as a paragraph: a content tag or a simple repeated container."""
        is_wrapper = (
            self.token.kind == kinds.PLAIN_BOX
            and self.n_fields == len(self.children) == 1
        )
        is_simple = is_wrapper or not self.children
        is_paragraph_like = is_simple and self.repeats and self.token.parent != ROOT
        return self.token.hint == kinds.NO_HINT and (
            self.token.kind in _CONTENT_KINDS or is_paragraph_like
        )

    def lineage(self) -> list["_Part"]:
        """Return this node and its ancestors, innermost first."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class Layout(NamedTuple):
    """Location of the article in one type of page: the ``body`` element and all its ``slots``.

    If the body is ``ambiguous``, several containers share its id, and only the one with the most
    non-link text is used.
    """

    body: int
    slots: list[int]
    ambiguous: bool

    def fill(self, tokens: list[Token], template_ids: Container[int]) -> list[str]:
        """Return the text in the slots. Tokens not in ``template_ids`` belong to their parent."""
        slots = set(self.slots)
        in_slot, body_positions = [ROOT in slots], [0]
        blocks: list[tuple[int, Token]] = []
        for position, token in enumerate(tokens[1:], 1):
            if token.id in template_ids:
                in_slot.append(token.id in slots)
            else:
                in_slot.append(in_slot[token.owner] and token.hint != kinds.FURNITURE)
            body_positions.append(
                position if token.id == self.body else body_positions[token.owner]
            )
            if token.kind == TEXT and in_slot[position]:
                blocks.append((body_positions[position], token))
        if self.ambiguous and blocks:
            chars_by_body = defaultdict(int)
            for body, token in blocks:
                chars_by_body[body] += (len(token.text) - token.link_chars) * bool(body)
            largest_body = max(chars_by_body, key=chars_by_body.get)
            blocks = [
                (body, token) for body, token in blocks if body in (0, largest_body)
            ]
        return [token.text for _, token in blocks]


@dataclass(frozen=True)
class Template:
    """A site's equivalence classes (as ordered token ids) and its layouts, most likely first."""

    classes: list[list[int]]
    layouts: list[Layout]

    def to_json(self) -> str:
        """Serialize the template to JSON for storage in a table."""
        return json.dumps([self.classes, self.layouts])

    @classmethod
    def from_json(cls, text: str) -> "Template":
        """Deserialize a template produced by ``to_json``."""
        classes, layouts = json.loads(text)
        return cls(classes, [Layout(*layout) for layout in layouts])

    def extract(self, tokens: list[Token]) -> list[str]:
        """Return a page's article blocks, or an empty list if most text is in unknown markup."""
        template_ids = self._fixed_tokens(tokens)
        char_counts = {True: 0, False: 0}
        for token in tokens:
            if token.text:
                char_counts[tokens[token.owner].id in template_ids] += (
                    len(token.text) - token.link_chars
                )
        layout = next(
            (layout for layout in self.layouts if layout.body in template_ids), None
        )
        return (
            layout.fill(tokens, template_ids)
            if layout and char_counts[True] >= char_counts[False]
            else []
        )

    def _fixed_tokens(self, tokens: list[Token]) -> set[int]:
        """Return the token ids of classes that appear on the page in complete, ordered repetitions.

        If a class is out of order, its elements are still included, but its text is treated as data.
        """
        class_by_token = {
            token: n for n, members in enumerate(self.classes) for token in members
        }
        sequences, template_ids = defaultdict(list), set()
        for token in tokens:
            if token.id in class_by_token:
                sequences[class_by_token[token.id]].append(token.id)
                if token.kind != TEXT:
                    template_ids.add(token.id)
        for class_id, sequence in sequences.items():
            members = self.classes[class_id]
            if sequence == members * (len(sequence) // len(members)):
                template_ids.update(members)
        return template_ids


def compute_page_stats(tokens: list[Token]) -> list[TokenStats]:
    """Compute statistics for each distinct token on a page."""
    stats_by_id: dict[int, TokenStats] = {}
    for position, (token_id, parent_index, kind, hint, text, link_chars) in enumerate(
        tokens
    ):
        stats = stats_by_id.get(token_id)
        if stats is None:
            stats = TokenStats(
                token_id, tokens[parent_index].id, kind, hint, place=position
            )
            stats_by_id[token_id] = stats
        stats.count += 1
        if text:
            parent_stats = stats_by_id[stats.parent]
            stats.chars += len(text) - link_chars
            parent_stats.chars += len(text)
            parent_stats.link_chars += link_chars
    return list(stats_by_id.values())


def infer_template(token_stats: Iterable[TokenStats]) -> Template:
    """Infer a template from a site's recurring tokens or from the elements of a single page."""
    tokens = _drop_duplicate_article_text(_sort_parents_first(token_stats))
    classes = _build_equivalence_classes(tokens)
    nodes = _build_element_tree(
        tokens, {token.id: n for n, members in enumerate(classes) for token in members}
    )
    layouts = [
        Layout(
            body.token.id,
            sorted(_find_article_slots(body, nodes)),
            body.token.kind == kinds.PLAIN_BOX and _find_article_region(body) is body,
        )
        for body in _find_body_candidates(nodes)
    ]
    return Template([[token.id for token in members] for members in classes], layouts)


def extract_single_page(tokens: list[Token]) -> list[str]:
    """Extract the article from a page in isolation, where template text cannot be identified."""
    elements = [stats for stats in compute_page_stats(tokens) if stats.kind != TEXT]
    return (
        infer_template(elements)
        .layouts[0]
        .fill(tokens, {stats.id for stats in elements})
    )


def _sort_parents_first(token_stats: Iterable[TokenStats]) -> list[TokenStats]:
    """Sort tokens breadth-first so that parents come before their children."""
    ordered, children = [], defaultdict(list)
    for token in sorted(
        token_stats, key=lambda token: (token.place / token.n_pages, token.id)
    ):
        (ordered if token.id == ROOT else children[token.parent]).append(token)
    for token in ordered:
        ordered.extend(children.pop(token.id, ()))
    return ordered


def _drop_duplicate_article_text(tokens: list[TokenStats]) -> list[TokenStats]:
    """Drop text tokens that share their occurrence vector with a specific headline text.

    These recur because the same article appears on several pages, so they are data regardless of
    how many duplicates exist.
    """
    headlines = {
        token.id: token.occurrences for token in tokens if token.kind == kinds.HEADLINE
    }
    headline_texts = (
        token for token in tokens if token.kind == TEXT and token.parent in headlines
    )
    duplicate_vectors = {token.occurrences for token in headline_texts} - set(
        headlines.values()
    )
    duplicate_vectors -= {token.occurrences for token in tokens if token.id == ROOT}
    return [
        token
        for token in tokens
        if token.kind != TEXT or token.occurrences not in duplicate_vectors
    ]


def _build_equivalence_classes(tokens: list[TokenStats]) -> list[list[TokenStats]]:
    """Group tokens by occurrence vector, splitting groups that span different parent classes.

    A text-only class is data that happens to recur, so it is excluded from the template.
    """
    class_ids: dict[tuple, int] = {}
    assignments: dict[int, tuple[tuple, int]] = {}
    parents = {token.id: token.parent for token in tokens}
    classes = defaultdict(list)
    for token in tokens:
        vector = token.occurrences
        parent_vector, class_id = assignments.get(token.parent, (None, -1))
        # Template text may be in one of many paragraphs; assign it to their container's class.
        if token.kind == TEXT and assignments[parents[token.parent]][0] == vector:
            parent_vector, class_id = assignments[parents[token.parent]]
        if vector != parent_vector:
            class_id = class_ids.setdefault((vector, class_id), len(class_ids))
        assignments[token.id] = vector, class_id
        classes[class_id].append(token)
    return [
        sorted(members, key=lambda token: token.place)
        for members in classes.values()
        if any(token.kind != TEXT for token in members)
    ]


def _build_element_tree(
    tokens: list[TokenStats], class_by_token: dict[int, int]
) -> list[_Part]:
    """Build the element tree, rolling each paragraph's prose length up to its parent container."""
    nodes: dict[int, _Part] = {}
    for token in tokens:
        parent_node = nodes.get(token.parent)
        if token.kind == TEXT:
            parent_node.stock_chars += token.chars
        else:
            nodes[token.id] = _Part(token, parent_node)
            if parent_node:
                parent_node.children.append(nodes[token.id])
                parent_node.n_fields += (
                    class_by_token[token.id] == class_by_token[token.parent]
                )
    for node in reversed(nodes.values()):
        token, parent = node.token, node.parent
        node.all_chars += token.chars
        node.all_link_chars += token.link_chars
        node.all_stock_chars += node.stock_chars
        node.prose_chars += token.chars - token.link_chars - 0.9 * node.stock_chars
        if parent is None:
            continue
        if token.hint != kinds.FURNITURE:
            parent.all_chars += node.all_chars
            parent.all_link_chars += node.all_link_chars
            parent.all_stock_chars += node.all_stock_chars
        if node.is_paragraph:
            parent.prose_chars += node.prose_chars
            node.prose_chars = 0
    return list(nodes.values())


def _find_body_candidates(nodes: list[_Part]) -> list[_Part]:
    """Return the top containers by prose per occurrence, so many short comments don't add up."""
    boilerplate_ids = set()
    article_ids = set()
    scores = []
    for node in nodes:
        token = node.token
        if token.parent in boilerplate_ids or token.hint in (
            kinds.FURNITURE,
            kinds.HEADER,
        ):
            boilerplate_ids.add(token.id)
        is_article = token.hint in (kinds.MAIN, kinds.ARTICLE)
        if token.parent in article_ids or is_article:
            article_ids.add(token.id)
        # Plain containers with a fixed count per page are distinct elements sharing an id, not a list.
        is_ambiguous = token.kind == kinds.PLAIN_BOX and token.has_fixed_count
        score = node.prose_chars / (token.n_pages if is_ambiguous else token.count)
        score += _EMPTY_ARTICLE_CHARS * is_article
        score *= min(token.n_pages / nodes[0].token.n_pages * _MAX_LAYOUTS, 1)
        has_headline = any(
            child.token.kind == kinds.HEADLINE for child in node.children
        )
        score *= _ARTICLE_WEIGHT if has_headline or token.id in article_ids else 1
        if token.id in boilerplate_ids:
            score = score * _FURNITURE_WEIGHT - _EMPTY_PAGE_CHARS
        scores.append(score)
    best, *others = heapq.nlargest(
        _MAX_LAYOUTS, range(len(nodes)), key=scores.__getitem__
    )
    alternatives = [
        index for index in others if scores[index] > _MIN_RIVAL_SHARE * scores[best]
    ]
    return [nodes[index] for index in (best, *alternatives)]


def _find_article_region(body: _Part) -> _Part:
    """Return the enclosing article element, or else the element containing all body sections."""
    for node in body.lineage():
        if node.token.hint == kinds.ARTICLE:
            return node
    is_section = body.repeats and body.token.kind != kinds.PLAIN_BOX
    return body.parent if is_section and body.parent.parent else body


def _find_article_slots(body: _Part, nodes: list[_Part]) -> set[int]:
    """Return article element ids, excluding boilerplate, link lists, notices and record lists."""
    required_ids = {node.token.id for node in body.lineage()}
    if paragraphs := [child for child in body.children if child.is_paragraph]:
        required_ids.add(max(paragraphs, key=lambda child: child.all_chars).token.id)

    def is_article_content(node: _Part) -> bool:
        token = node.token
        is_container = (
            token.kind in (kinds.NAMED_BOX, kinds.PLAIN_BOX) and not node.is_paragraph
        )
        has_content_parent = node.parent.token.kind in _CONTENT_KINDS
        is_record = (
            is_container
            and not has_content_parent
            and node.repeats
            and node.n_fields > 0
        )
        return token.id in required_ids or not (
            token.hint in (kinds.FURNITURE, kinds.HEADER)
            or is_record
            or node.all_link_chars > _MAX_LINK_SHARE * node.all_chars
            or node.all_stock_chars > _MAX_STOCK_SHARE * node.all_chars
        )

    selected = [_find_article_region(body)]
    for node in selected:
        selected.extend(filter(is_article_content, node.children))
    if all(node.token.kind != kinds.HEADLINE for node in selected):
        selected.extend(_find_headlines(selected[0], nodes))
    return {node.token.id for node in selected}


def _find_headlines(region: _Part, nodes: list[_Part]) -> list[_Part]:
    """Return the page-specific headlines in the region's header or adjacent to the region."""
    parent_ids = {region.token.id}
    if region.parent and region.token.hint != kinds.ARTICLE:
        parent_ids.add(region.parent.token.id)
    non_root_ids = parent_ids - {ROOT}
    parent_ids |= {
        node.token.id
        for node in nodes
        if node.token.hint == kinds.HEADER and node.token.parent in non_root_ids
    }
    return [
        node
        for node in nodes
        if node.token.kind == kinds.HEADLINE
        and node.token.parent in parent_ids
        and node.token.hint != kinds.FURNITURE
        and node.all_stock_chars <= _MAX_STOCK_SHARE * node.all_chars
    ]
