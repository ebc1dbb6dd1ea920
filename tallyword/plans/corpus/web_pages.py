"""Parse raw web pages into text blocks for retrieval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tallyword.operators.html import html_blocks
from tallyword.operators.partitioning import spread
from tallyword.sources.inputs import read_input
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder


def parse_html_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each web page into titles, headings, paragraphs, list items and table rows, tagged with their section.

    Overwrites the `pages_parsed` table (one row per page) and returns one row per block.
    """
    pages = spread(read_input(spark, data_dir, "pages"))
    table = Table(spark, f"{out_dir or new_folder(spark, 'pages')}/pages_parsed")
    parsed = table.replace(
        pages.select("page_id", "url", html_blocks("html").alias("blocks"))
    )
    blocks = parsed.select(
        "page_id", posexplode("blocks").alias("block_index", "block")
    )
    return blocks.select("page_id", "block_index", "block.*")
