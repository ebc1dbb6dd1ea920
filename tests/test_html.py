"""Tests for parsing HTML into layout blocks. The malformed markup is synthetic test data."""

import re
import time
from html.parser import HTMLParser

from tallyword.operators.html import html_blocks
from tallyword.plans.corpus.web_pages import parse_html_layout
from tallyword.sources.inputs import read_input
from tests.helpers import apply, collect_sorted


class ReferenceBlockParser(HTMLParser):
    """Reference implementation that extracts blocks from well-formed pages with the standard library parser."""

    KINDS = {"title": "title", "li": "list_item", "tr": "table_row"} | {
        f"h{level}": "heading" for level in range(1, 7)
    }

    def __init__(self, html):
        super().__init__()
        self.pieces = [["paragraph", ""]]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.cut(tag, self.KINDS.get(tag, "paragraph"))

    def handle_endtag(self, tag):
        self.cut(tag, "paragraph")

    def handle_data(self, data):
        self.pieces[-1][1] += "" if self.cdata_elem in ("script", "style") else data

    def cut(self, tag, block_type):
        if tag in ("br", "td", "th"):
            self.handle_data(" ")
        elif tag not in "a b i u em strong span code script style".split():
            self.pieces.append([block_type, ""])

    def __iter__(self):
        section = None
        for block_type, text in self.pieces:
            if text := re.sub(r"(?a)\s+", " ", text).strip(" "):
                section = text if block_type == "heading" else section
                yield block_type, text, section


def test_assigns_block_type_and_section(spark):
    page = (
        "<title>Owls</title>Intro<H2 id=a>Diet</H2><ul><li><b>Mi</b>ce<br/>and\n voles</li></ul><h3> </h3>"
        "<tr><th>Day</th><td>2</td></tr><h1>End</h1><link>same<p>same"
    )
    assert apply(spark, html_blocks, [page, "<p> </p>", None]) == [
        [
            ("title", "Owls", None),
            ("paragraph", "Intro", None),
            ("heading", "Diet", "Diet"),
            ("list_item", "Mice and voles", "Diet"),
            ("table_row", "Day 2", "Diet"),
            ("heading", "End", "End"),
            ("paragraph", "same", "End"),
            ("paragraph", "same", "End"),
        ],
        [],
        None,
    ]


def test_handles_malformed_markup_and_entities(spark):
    expected = {
        "a<!-- <p> <script> -->b": ["ab"],
        "a<SCRIPT>'<!--</p>'</script >b<style>never closed": ["ab"],
        "a<!-- never closed": ["a"],
        "1 < 2 <3 > 0 <p never closed": ["1 < 2 <3 > 0 <p never closed"],
        "<<b>p>": ["<p>"],
        "a<scripts>b</script>c": ["a", "b", "c"],
        "&amp;lt; &lt;p&gt;&nbsp;&copy;": ["&lt; <p>\xa0©"],
        "<h1>x" * 20_000: ["x"] * 20_000,
    }
    actual = apply(spark, lambda html: html_blocks(html)["block_text"], list(expected))
    assert actual == list(expected.values())


def test_parses_megabytes_of_unclosed_tags_within_time_limit(spark):
    unclosed_tags = "a<b " * 1_250_000
    start_time = time.monotonic()
    pages = [
        f"<h1>x</h1>{unclosed_tags}<!-- never closed",
        f"x<script>{'</script ' * 500_000}",
    ]
    assert apply(spark, lambda html: html_blocks(html)["block_text"], pages) == [
        ["x", unclosed_tags.strip()],
        ["x"],
    ]
    assert time.monotonic() - start_time < 30


def test_complete_pages_match_reference_parser(spark, any_data):
    pages_df = read_input(spark, any_data, "pages").filter("endswith(html, '</html>')")
    expected = [
        (page_id, i, *block)
        for page_id, _, html in collect_sorted(pages_df)
        for i, block in enumerate(ReferenceBlockParser(html))
    ]
    assert (
        collect_sorted(
            parse_html_layout(spark, any_data).join(pages_df, "page_id", "semi")
        )
        == expected
        != []
    )
