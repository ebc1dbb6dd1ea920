"""Maintain the listings table and its search index. The highest change_id identifies a listing's current version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    desc,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tallyword.operators.ranking import first_per_group
from tallyword.operators.search import SearchIndex
from tallyword.sources.inputs import read_input, read_lookup
from tallyword.sources.keyed_log import KeyedLog
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder

# The columns that make up a listing's searchable text, mapped to the heading that precedes each.
_HEADINGS = {
    "summary": "Summary\n\n",
    "description": "\n\n\nDescription\n\n",
    "space": "\n\n\nSpace\n\n",
}


def listing_index(spark: SparkSession, out_dir: str) -> SearchIndex:
    """Return the listing search index under `out_dir`."""
    return SearchIndex(
        spark,
        f"{out_dir}/search_index",
        key="listing_id",
        version="change_id",
        text="listing_text",
    )


def to_index_changes(changes: DataFrame) -> DataFrame:
    """Map changes to the index's input schema. The text is null, and yields no terms, if any of its parts is null."""
    text = concat(
        *(concat(lit(heading), column) for column, heading in _HEADINGS.items())
    )
    attributes = ["room_type", "amenities", "price", "cancellation_policy"]
    return changes.select(
        "listing_id", "change_id", "is_deleted", text.alias("listing_text"), *attributes
    )


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained search queries.

    Columns: search_id, search_text, and the filters wanted_room_type and wanted_amenity (null matches any value).
    """
    columns = {
        "search_id": "code",
        "search_text": "name",
        "wanted_room_type": "detail",
        "wanted_amenity": "extra",
    }
    return read_lookup(spark, data_dir, "search", **columns)


def listing_log(spark: SparkSession, out_dir: str) -> KeyedLog:
    """Return the listing version log under `out_dir`."""
    return KeyedLog(Table(spark, f"{out_dir}/listing_versions"), "listing_id")


def latest_versions(listings: KeyedLog) -> DataFrame:
    """Return each listing's latest version. Tombstones are kept so a late-arriving change cannot undo a delete."""
    return first_per_group(listings.table.read(), ["listing_id"], [desc("change_id")])


def merge_changes(listings: KeyedLog, changes: DataFrame) -> None:
    """Append changes newer than their listing's stored version. Existing files are rewritten only by compaction."""
    listings.table.append(listings.newer(changes, "change_id").drop("replaces"))
    if listings.compaction_is_due():
        listings.compact(latest_versions(listings))


def listings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the stored listings in unordered batches and return the active listings."""
    listings = listing_log(spark, out_dir or new_folder(spark, "listings"))
    for changes in _split_change_feed(spark, data_dir, batches):
        merge_changes(listings, changes)
    active_listings = latest_versions(listings).filter(~col("is_deleted"))
    return active_listings.select(
        "listing_id", *active_listings.drop("listing_id", "is_deleted").columns
    )


def listing_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the search index over the active listings and return one row per term and listing."""
    index = listing_index(spark, out_dir or new_folder(spark, "listings"))
    index.rebuild(to_index_changes(read_input(spark, data_dir, "listing_changes")))
    return index.postings().select(
        "term",
        "listing_id",
        "term_count",
        col("length").alias("listing_length"),
        col("documents_with_term").alias("listings_with_term"),
    )


def search_index_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Compact the search index in `out_dir` by removing superseded versions, and return the remaining versions.

    Run this between runs of the indexing stream. Search results are unchanged, and deleted listings remain as
    tombstones without postings. If `out_dir` is omitted, a new index is first built from the feed in `batches` batches.
    """
    index = listing_index(spark, out_dir or new_folder(spark, "listings"))
    if not out_dir:
        for batch_id, changes in enumerate(
            _split_change_feed(spark, data_dir, batches)
        ):
            index.update(to_index_changes(changes), f"batch {batch_id}")
    index.compact()
    return index.stored_versions()


def listing_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searches: DataFrame | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top listings for each search from the index in `out_dir`, building the index if it does not exist.

    `searches` defaults to the output of `read_searches` and must have the same columns.
    """
    index = listing_index(spark, out_dir or new_folder(spark, "listings"))
    if not index.exists():
        index.rebuild(to_index_changes(read_input(spark, data_dir, "listing_changes")))
    searches = read_searches(spark, data_dir) if searches is None else searches
    matches_room_type = isnull("wanted_room_type") | (
        col("room_type") == col("wanted_room_type")
    )
    matches_amenity = isnull("wanted_amenity") | array_contains(
        "amenities", col("wanted_amenity")
    )
    return index.search(searches, matches_room_type & matches_amenity, limit).drop(
        "amenities"
    )


def _split_change_feed(
    spark: SparkSession, data_dir: str, batches: int
) -> list[DataFrame]:
    changes = read_input(spark, data_dir, "listing_changes")
    return [
        changes.filter(pmod(xxhash64("change_id"), lit(batches)) == batch)
        for batch in range(batches)
    ]
