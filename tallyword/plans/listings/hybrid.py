"""Hybrid keyword and vector search over listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    lit,
    to_json,
    transform,
    xxhash64,
)

from tallyword.functions.vectors import EMBEDDING_COLUMN
from tallyword.models.embedding import HASHING_EMBEDDER, Embedder
from tallyword.operators.nearest import nearest_within_cells
from tallyword.operators.ranking import fuse_rankings
from tallyword.operators.retrieval import append_embedded, with_embedding
from tallyword.plans.listings.catalogue import (
    listing_index,
    listing_search,
    read_searches,
)
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder


def listing_hybrid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searches: DataFrame | None = None,
    limit: int = 10,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Fuse the top keyword and vector results for each search into a single ranking.

    Keyword search matches exact names, while vector search matches paraphrases. Each returns up to `limit` hits and
    applies the search's filters. Columns: search_id, hit_rank, listing_id, score, keyword_rank and vector_rank.
    """
    out_dir = out_dir or new_folder(spark, "listings")
    searches = read_searches(spark, data_dir) if searches is None else searches
    keyword_hits = listing_search(spark, data_dir, out_dir, searches, limit)

    filter_keys = array(
        _filter_join_key(col("wanted_room_type"), col("wanted_amenity"))
    )
    queries = with_embedding(searches, "search_text", embedder).select(
        "search_id", EMBEDDING_COLUMN, filter_keys.alias("cells")
    )
    candidates = _embedded_listings(spark, out_dir, embedder).select(
        "listing_id", EMBEDDING_COLUMN, _matching_filter_keys().alias("cells")
    )
    vector_hits = nearest_within_cells(queries, candidates, limit, embedder.width)
    return fuse_rankings(
        {"keyword_rank": keyword_hits, "vector_rank": vector_hits},
        "search_id",
        "listing_id",
    )


def _embedded_listings(
    spark: SparkSession, out_dir: str, embedder: Embedder
) -> DataFrame:
    """Return the index's active listings with their embeddings. Each listing version is embedded only once."""
    table = Table(spark, f"{out_dir}/listing_embeddings")
    join_keys = ["listing_id", "change_id"]
    active_listings = listing_index(spark, out_dir).documents()
    new_versions = (
        active_listings.join(table.read(), join_keys, "left_anti")
        if table.exists()
        else active_listings
    )
    append_embedded(
        table, new_versions.select(*join_keys, "listing_text"), "listing_text", embedder
    )
    return active_listings.join(
        table.read().select(*join_keys, EMBEDDING_COLUMN), join_keys
    )


def _filter_join_key(room_type: Column, amenity: Column) -> Column:
    return xxhash64(to_json(array(room_type, amenity)))


def _matching_filter_keys() -> Column:
    """Return the hash key of every filter a listing satisfies, so that filtering can run as an equi-join."""
    wildcard = lit(None).cast("string")
    amenities = array_append(coalesce("amenities", array(wildcard)), wildcard)
    filter_keys = [
        transform(amenities, lambda amenity: _filter_join_key(room_type, amenity))
        for room_type in (wildcard, col("room_type"))
    ]
    return array_union(*filter_keys)
