"""Split HTML into layout blocks using Spark string functions. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    instr,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from tallyword.functions.columns import ColumnOrName, bind_once

_TAG_NAME_END = r"(?![^\s/>])"
# Matches a comment, a whole script or style element, any other tag, or text. Unclosed comments, scripts and styles
# extend to the end of the input.
_TOKEN = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_TAG_NAME_END}[^>]*+>.*?(?:</\1{_TAG_NAME_END}[^>]*+>|\z)"
    r"|<[a-z/!][^>]*+>|<|[^<]++"
)
_IGNORED_MARKUP = (
    rf"(?i)\A<(?:!--|(?:script|style|/?(?:a|b|i|u|em|strong|span|code)){_TAG_NAME_END})"
)
_WORD_SEPARATOR_TAG = rf"(?i)\A</?(?:br|td|th){_TAG_NAME_END}"
# Opening tag pattern for each block kind. All other blocks are paragraphs.
_BLOCK_TAG_PATTERNS = {
    "title": "title",
    "heading": "h[1-6]",
    "list_item": "li",
    "table_row": "tr",
}
# HTML entities to decode. The ampersand comes last to prevent double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\xa0",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def html_blocks(html: ColumnOrName) -> Column:
    """Return a page's non-empty blocks in order, each a struct(kind, block_text, section). Null input yields null.

    Inline formatting and link tags are stripped, line breaks and table cell tags become spaces, and all other tags end
    a block. The section is the text of the most recent heading.
    """
    tokens = regexp_extract_all(_without_unfinished_tags(html), lit(_TOKEN), 0)
    normalized = array_join(transform(tokens, _normalize_token), "")
    blocks = transform(split(concat(lit("paragraph>"), normalized), "<"), _parse_block)
    return bind_once(
        F.filter(blocks, lambda block: block["block_text"] != ""), _with_sections
    )


def _without_unfinished_tags(html: ColumnOrName) -> Column:
    """Escape each `<` after the last `>` unless it opens a comment, to avoid failed regex scans to the end of input."""
    tail = substring_index(html, ">", -1)
    return concat(
        left(html, length(html) - length(tail)),
        regexp_replace(tail, "<(?!!--)", "&lt;"),
    )


def _normalize_token(token: Column) -> Column:
    """Convert a token to text with `<` escaped, or to a `<kind>` marker if it starts a block."""
    result = when(token == "<", "&lt;").when(~token.startswith("<"), token)
    result = result.when(token.rlike(_IGNORED_MARKUP), "").when(
        token.rlike(_WORD_SEPARATOR_TAG), " "
    )
    for kind, tag in _BLOCK_TAG_PATTERNS.items():
        result = result.when(token.rlike(rf"(?i)\A<{tag}{_TAG_NAME_END}"), f"<{kind}>")
    return result.otherwise("<paragraph>")


def _parse_block(piece: Column) -> Column:
    text = substr(piece, instr(piece, ">") + 1)
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    normalized_text = trim(regexp_replace(text, r"\s{2,}|[\s&&[^ ]]", " "))
    return struct(
        substring_index(piece, ">", 1).alias("kind"),
        normalized_text.alias("block_text"),
    )


def _with_sections(blocks: Column) -> Column:
    """Add a `section` field to each block. Slicing the array at headings means each block is visited only once."""

    def build_section(start: Column, end: Column) -> Column:
        heading = when(blocks[start]["kind"] == "heading", blocks[start]["block_text"])
        section_blocks = F.slice(blocks, start + 1, coalesce(end, size(blocks)) - start)
        return transform(
            section_blocks, lambda block: block.withField("section", heading)
        )

    section_starts = transform(
        blocks, lambda block, i: when((i == 0) | (block["kind"] == "heading"), i)
    )
    return bind_once(
        array_compact(section_starts),
        lambda starts: flatten(
            transform(starts, lambda start, i: build_section(start, get(starts, i + 1)))
        ),
    )
