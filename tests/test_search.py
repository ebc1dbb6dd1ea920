"""Test the listing table and its search index with late-arriving changes, duplicates and deletes."""

import random
from dataclasses import replace

import pytest

from tallyword.operators import max_score, search
from tallyword.operators.max_score import WeightedDocuments
from tallyword.plans.listings import catalogue
from tallyword.plans.listings.hybrid import listing_hybrid_search
from tallyword.sources.inputs import INPUT_COLUMNS
from tallyword.sources.table import Table
from tests.helpers import (
    assert_matches_statement,
    brute_force_top_k,
    make_df,
    hash_embedding,
    collect_sorted,
    write_inputs,
)


def make_change(change_id, listing_id, summary=None, deleted=False, **attributes):
    text_fields = (
        {} if deleted else {"summary": summary, "description": "", "space": ""}
    )
    return {
        "change_id": change_id,
        "listing_id": listing_id,
        "is_deleted": deleted,
        **text_fields,
        **attributes,
    }


LOFT = make_change(5, 1, "loft loft", room_type="Bunk")
BATCHES = [
    [
        LOFT,
        make_change(6, 2, deleted=True),
        make_change(1, 3, "barn"),
        make_change(9, 4, "hut"),
    ],
    [
        make_change(2, 1, "outdated"),
        make_change(3, 2, "stays deleted"),
        make_change(4, 3, deleted=True),
        make_change(10, 4, None),
    ],
    [make_change(7, 3, "Loft", amenities=[None, "wifi"])] * 2 + [LOFT],
]
ALL_CHANGES = [row for batch in BATCHES for row in batch]


def feed(spark, rows):
    return make_df(spark, INPUT_COLUMNS["listing_changes"], rows)


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    change_log = catalogue.listing_log(spark, str(tmp_path))
    for batch in [*BATCHES, BATCHES[0]]:
        catalogue.merge_changes(change_log, feed(spark, batch))
    active_df = catalogue.latest_versions(change_log).filter("NOT is_deleted")
    assert collect_sorted(active_df, "listing_id", "summary") == [
        (1, "loft loft"),
        (3, "Loft"),
        (4, None),
    ]
    assert change_log.table.read().count() == 7


def test_incremental_index_matches_rebuild_before_and_after_compaction(spark, tmp_path):
    index = catalogue.listing_index(spark, str(tmp_path))
    for batch_id, batch in enumerate([*BATCHES, BATCHES[0]]):
        index.update(
            catalogue.to_index_changes(feed(spark, batch)), f"batch {batch_id}"
        )
    updated_postings = collect_sorted(index.postings())
    index.compact()
    assert collect_sorted(index.postings()) == updated_postings
    assert (
        Table(spark, f"{index.folder}/postings").read().count()
        == len(updated_postings)
        == 8
    )
    index.rebuild(catalogue.to_index_changes(feed(spark, ALL_CHANGES)))
    assert collect_sorted(index.postings()) == updated_postings


def test_update_writes_only_changed_rows_and_defers_compaction(spark, tmp_path):
    index = replace(catalogue.listing_index(spark, str(tmp_path)), patience=1)
    documents_table = Table(spark, f"{index.folder}/documents")
    index.rebuild(
        catalogue.to_index_changes(
            feed(spark, [make_change(1, 1, "old"), make_change(2, 2, "at rest")])
        )
    )
    initial_files = set(documents_table.read().inputFiles())
    index.update(
        catalogue.to_index_changes(
            feed(spark, [make_change(3, 1, "new"), make_change(0, 2, "late")])
        ),
        "first",
    )
    assert initial_files < set(documents_table.read().inputFiles()) and collect_sorted(
        documents_table.read(), "change_id"
    ) == [(1,), (2,), (3,)]
    index.update(
        catalogue.to_index_changes(feed(spark, [make_change(4, 1, deleted=True)])),
        "second",
    )
    assert (
        documents_table.read().count() == 4
        and index.compact_if_due()
        and not index.compact_if_due()
    )
    assert collect_sorted(documents_table.read(), "change_id") == [
        (2,),
        (4,),
    ] and collect_sorted(index.documents(), "listing_id") == [(2,)]


@pytest.mark.parametrize("stops_at", ["documents", "postings"])
def test_interrupted_update_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch, stops_at
):
    index = catalogue.listing_index(spark, str(tmp_path))
    index.rebuild(catalogue.to_index_changes(feed(spark, [make_change(1, 1, "old")])))
    initial_postings = collect_sorted(index.postings())
    changes_df = catalogue.to_index_changes(feed(spark, [make_change(2, 1, "new")]))
    original_append = Table.append

    def append_or_fail(table, *args, **kwargs):
        if table.path.endswith(stops_at):
            raise InterruptedError
        return original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_fail)
        index.update(changes_df, "batch")
    assert collect_sorted(index.postings()) == initial_postings
    if stops_at == "postings":
        with pytest.raises(RuntimeError, match="halfway"):
            index.compact()
    index.update(changes_df, "batch")
    assert collect_sorted(index.postings(), "term") == [
        ("description",),
        ("new",),
        ("space",),
        ("summary",),
    ]


def test_update_after_interrupted_compaction_does_not_restore_stale_postings(
    spark, tmp_path, monkeypatch
):
    index = catalogue.listing_index(spark, str(tmp_path))
    original_rewrite = Table.rewrite
    index.rebuild(catalogue.to_index_changes(feed(spark, [make_change(1, 1, "old")])))
    index.update(
        catalogue.to_index_changes(feed(spark, [make_change(2, 1, "new")])), "first"
    )

    def rewrite_or_fail(table, *args, **kwargs):
        if table.path.endswith("postings"):
            raise InterruptedError
        original_rewrite(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", rewrite_or_fail)
        index.compact()
    index.update(
        catalogue.to_index_changes(feed(spark, [make_change(3, 2, deleted=True)])),
        "second",
    )
    assert collect_sorted(index.postings(), "term") == [
        ("description",),
        ("new",),
        ("space",),
        ("summary",),
    ]


def test_compaction_job_does_not_require_change_feed(spark, tmp_path):
    index = catalogue.listing_index(spark, str(tmp_path))
    index.rebuild(
        catalogue.to_index_changes(
            feed(spark, [make_change(1, 1, "old"), make_change(2, 2, "barn")])
        )
    )
    index.update(
        catalogue.to_index_changes(
            feed(
                spark, [make_change(3, 1, "new loft"), make_change(4, 2, deleted=True)]
            )
        ),
        "batch",
    )
    current_versions = [(1, 3, False, 5), (2, 4, True, 0)]
    assert collect_sorted(index.stored_versions()) == sorted(
        [(1, 1, False, 4), (2, 2, False, 4), *current_versions]
    )
    assert (
        collect_sorted(
            catalogue.search_index_compaction(
                spark, str(tmp_path / "no feed"), str(tmp_path)
            )
        )
        == current_versions
    )


@pytest.mark.parametrize("pushed_down_terms", [1_000, 0], ids=["filtered", "joined"])
def test_filters_restrict_hits_without_changing_term_weights(
    spark, tmp_path, monkeypatch, pushed_down_terms
):
    monkeypatch.setattr(search, "_MAX_PUSHED_DOWN_TERMS", pushed_down_terms)
    searches = [
        ("any", "search", "LOFT loft, barn"),
        ("bunk", "search", "loft", "Bunk"),
        ("wifi", "search", "loft", None, "wifi"),
        ("both", "search", "loft", "Bunk", "wifi"),
        ("blank", "search", None),
    ]
    data_dir = write_inputs(tmp_path, listing_changes=ALL_CHANGES, lookups=searches)
    hits_df = catalogue.listing_search(spark, data_dir)
    ranking = collect_sorted(hits_df, "search_id", "hit_rank", "listing_id")
    assert ranking == [("any", 1, 1), ("any", 2, 3), ("bunk", 1, 1), ("wifi", 1, 3)]
    assert_matches_statement(hits_df, "listing_search", data_dir)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_common_term_search_prunes_most_candidates_before_scoring(
    spark, tmp_path, monkeypatch, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng, num_listings = random.Random(0), 6_000
    texts = [
        " ".join([f"w{key % 97}"] * rng.randint(1, 3) + ["x"] * rng.randrange(200))
        for key in range(num_listings)
    ]
    listings = [
        make_change(key, key, text, room_type="Bunk" if key % 3 else "Loft")
        for key, text in enumerate(texts)
    ]
    searches = [
        (f"s{n}", "search", f"space w{n} summary", "Loft" if n % 2 else None)
        for n in range(20)
    ]
    searches.append(("common", "search", "space"))
    original_scored = WeightedDocuments.scored
    block_sizes = []

    def record_block_sizes(documents, blocks_df, *args):
        block_sizes.extend(size for (size,) in blocks_df.select("size").collect())
        return original_scored(documents, blocks_df, *args)

    monkeypatch.setattr(WeightedDocuments, "scored", record_block_sizes)
    data_dir = write_inputs(tmp_path, listing_changes=listings, lookups=searches)
    assert_matches_statement(
        catalogue.listing_search(spark, data_dir), "listing_search", data_dir
    )
    assert sum(block_sizes) < 0.05 * num_listings * len(searches)


def test_selective_filter_returns_low_scoring_matches(spark, tmp_path):
    listings = [
        make_change(key, key, "x " * (key // 100), room_type=str(key // 11_997))
        for key in range(12_000)
    ]
    data_dir = write_inputs(
        tmp_path, listing_changes=listings, lookups=[("rare", "search", "space", "1")]
    )
    assert collect_sorted(catalogue.listing_search(spark, data_dir), "listing_id") == [
        (11_997,),
        (11_998,),
        (11_999,),
    ]


def test_shared_selective_filter_is_evaluated_once_per_listing(
    spark, tmp_path, monkeypatch
):
    num_listings = 3_000
    original_join_lookup = max_score.join_lookup
    join_row_counts = []
    listings = [
        make_change(
            key, key, "x " * (key // 100), room_type=str(key // (num_listings - 3))
        )
        for key in range(num_listings)
    ]
    searches = [(f"s{n}", "search", f"space unknown{n}", "1") for n in range(40)]

    def record_join_row_count(*args):
        joined_df = original_join_lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(max_score, "join_lookup", record_join_row_count)
    data_dir = write_inputs(tmp_path, listing_changes=listings, lookups=searches)
    assert_matches_statement(
        catalogue.listing_search(spark, data_dir), "listing_search", data_dir
    )
    assert num_listings < sum(join_row_counts) < 1.1 * num_listings


def test_search_filter_is_optional(spark, tmp_path):
    index = catalogue.listing_index(spark, str(tmp_path))
    index.rebuild(catalogue.to_index_changes(feed(spark, ALL_CHANGES)))
    hits_df = index.search(
        make_df(spark, "search_id string, search_text string", [("any", "loft")])
    )
    assert collect_sorted(hits_df, "hit_rank", "listing_id") == [(1, 1), (2, 3)]


def test_hybrid_search_applies_reciprocal_rank_fusion_to_exact_filtered_rankings(
    spark, any_data, tmp_path
):
    hits = (
        listing_hybrid_search(spark, any_data, str(tmp_path))
        .orderBy("hit_rank")
        .collect()
    )
    keyword_ranking = [
        hit[:3]
        for hit in collect_sorted(
            catalogue.listing_search(spark, any_data, str(tmp_path))
        )
    ]
    assert (
        sorted(
            (hit.search_id, hit.keyword_rank, hit.listing_id)
            for hit in hits
            if hit.keyword_rank
        )
        == keyword_ranking
    )

    listings = catalogue.listing_index(spark, str(tmp_path)).documents().collect()
    vectors = {
        listing.listing_id: hash_embedding(listing.listing_text) for listing in listings
    }
    for search_id, text, room_type, amenity in catalogue.read_searches(
        spark, any_data
    ).collect():
        filtered_vectors = {
            listing.listing_id: vectors[listing.listing_id]
            for listing in listings
            if room_type in (None, listing.room_type)
            and amenity in (None, *(listing.amenities or ()))
        }
        search_hits = [hit for hit in hits if hit.search_id == search_id]
        vector_ranking = sorted(
            (hit.vector_rank, hit.listing_id) for hit in search_hits if hit.vector_rank
        )
        assert vector_ranking == list(
            enumerate(
                brute_force_top_k(hash_embedding(text), filtered_vectors, 10), start=1
            )
        )
        rrf_scores = [
            sum(1 / (60 + rank) for rank in hit[-2:] if rank) for hit in search_hits
        ]
        assert (
            [hit.score for hit in search_hits]
            == rrf_scores
            == sorted(rrf_scores, reverse=True)
        )
