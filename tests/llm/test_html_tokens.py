"""Tests for the HTML tokenizer's handling of inline markup."""

import pytest

from starsift.llm.html_tokens import TEXT, HtmlTokenizer


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ('<p>One <span class="ad">Buy <span>now</span>!</span> two</p>', ["One two"]),
        (
            '<p>One<span style="display: none">x</span><small hidden>y</small>.</p>',
            ["One."],
        ),
        ('<div>One <ins class="sponsored"><p>Buy</p></ins> two</div>', ["One two"]),
        ('<p>One <span class="ad">never closed<p>Two</p>', ["One", "Two"]),
        ("<div><span hidden>never closed</div><p>Two</p>", ["Two"]),
        ('<p>One <span class="ad"/>two</p>', ["One two"]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        (
            "<p><span>One <span hidden>x</span>two</span> <ins>three</ins></p>",
            ["One two three"],
        ),
    ],
)
def test_drops_only_hidden_and_ad_inline_elements(page, blocks):
    assert [
        token.text for token in HtmlTokenizer().tokens(page) if token.kind == TEXT
    ] == blocks
