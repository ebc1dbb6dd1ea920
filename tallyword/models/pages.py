"""Page extractors: functions that map a binary content column to an array of page texts, or null if unreadable.

To read PDFs or scans, wrap a PDF or OCR library with `python_extractor`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import split

from tallyword.functions.parsing import decode_utf8
from tallyword.functions.python import batch_udf

PageExtractor = Callable[[Column], Column]


def form_feed_pages(content: Column) -> Column:
    """Baseline extractor: split UTF-8 text on form feeds. Pages are not trimmed, and empty pages are kept."""
    return split(decode_utf8(content), "\f")


def python_extractor(read_pages: Callable[[bytes], list[str]]) -> PageExtractor:
    """Wrap a function that parses one file's bytes as an extractor. If it raises, the file is treated as unreadable."""

    def read_batch(contents: list[bytes]) -> list[list[str] | None]:
        return [_try_read_pages(read_pages, content) for content in contents]

    return lambda content: batch_udf(read_batch, "array<string>")(content)


def _try_read_pages(
    read_pages: Callable[[bytes], list[str]], content: bytes
) -> list[str] | None:
    try:
        return read_pages(content)
    except Exception:
        return None
