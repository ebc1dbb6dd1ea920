"""From files to parsed documents, and from those to pages and blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    inline,
    inline_outer,
    isnotnull,
    json_object_keys,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tallyword.functions.columns import expand_struct, bind_once
from tallyword.models.pages import PageExtractor


def parse_files(
    files: DataFrame, extractor: PageExtractor, keep: Sequence[str] = ()
) -> DataFrame:
    """doc_path, the `keep` columns and `parsed`: {pages: [{index, content}, ...]}, or null for an unreadable file."""
    numbered = transform(
        "pages",
        lambda content, index: struct(index.alias("index"), content.alias("content")),
    )
    parsed = when(isnotnull("pages"), struct(numbered.alias("pages")))
    extracted = files.select(
        "relative_path",
        *keep,
        expand_struct(struct(extractor(col("content")).alias("pages")))
    )
    return extracted.select(
        col("relative_path").alias("doc_path"), *keep, parsed.alias("parsed")
    )


def describe_parsed(documents: DataFrame) -> DataFrame:
    """What each parsed value holds: its pages, first page, characters and the member names of its page objects."""
    pages = col("parsed.pages")
    characters = aggregate(
        pages["content"],
        lit(0).cast("long"),
        lambda total, text: total + coalesce(length(text), lit(0)),
    )
    member_names = json_object_keys(
        to_json(get(pages, 0), {"ignoreNullFields": "false"})
    )
    return documents.select(
        "doc_path",
        pages.isNotNull().alias("parsed_ok"),
        array_size(pages).alias("page_count"),
        get(pages, 0)["content"].alias("first_page"),
        characters.alias("total_characters"),
        array_join(sort_array(member_names), ",").alias("page_keys"),
    )


def chunk_pages(documents: DataFrame) -> DataFrame:
    """doc_path, page_num and chunk_text for each page that has at least one character."""
    pages = documents.select(
        "doc_path", inline("parsed.pages").alias("page_num", "chunk_text")
    )
    return pages.filter(col("chunk_text") != "")


def layout_blocks(documents: DataFrame) -> DataFrame:
    """One row per block of lines between blank lines: doc_path, page_num, block_num, block_type and block_text.

    A block is a heading, a table, a run of labelled fields or a paragraph. A document without any block gets one row
    of type 'unreadable' or 'blank', so that every file is accounted for.
    """

    def blocks_of(page: Column) -> Column:
        texts = regexp_extract_all(
            page["content"], lit(r"(?md)(?:^(?=[^\S\n]*+\S).++\n?)++"), 0
        )
        return transform(
            texts,
            lambda text, at: struct(
                page["index"].alias("page_num"),
                at.alias("block_num"),
                rtrim(text, lit("\r\n")).alias("block_text"),
            ),
        )

    text = col("block_text")
    kind = (
        when(~col("readable"), "unreadable")
        .when(text.isNull(), "blank")
        .when(text.rlike(r"\A(?:#+ .*|[\p{Lu}\h]+)\z"), "heading")
        .when(_most_lines_match(text, r"\|"), "table")
        .when(_most_lines_match(text, r"\A\h*\p{L}+(?: \p{L}+)?\h*:"), "fields")
        .otherwise("paragraph")
    )
    # Selected beside the generator, `readable` would be computed after it, from a copy of the document in every block.
    opened = documents.select(
        "doc_path", isnotnull("parsed").alias("readable"), "parsed.pages"
    )
    blocks = opened.select(
        "doc_path", "readable", inline_outer(flatten(transform("pages", blocks_of)))
    )
    return blocks.select(
        "doc_path", "page_num", "block_num", kind.alias("block_type"), "block_text"
    )


def _most_lines_match(text: Column, pattern: str) -> Column:
    return bind_once(
        split(text, "\n"),
        lambda lines: 2 * size(F.filter(lines, lambda line: line.rlike(pattern)))
        > size(lines),
    )
