"""Test the manifest against an in-memory Merkle tree built level by level. Tampered rows are synthetic test data."""

from collections import Counter
from hashlib import sha256

import pytest

from tallyword.llm import midstates
from tallyword.llm.jobs import audit_report, manifest_audit
from tallyword.llm.merkle_manifest import Manifest, verify_proof
from tallyword.sources.inputs import read_input
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, corpus, make_edge_case_corpus


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    fields = doc_id, source, lang, n_chars, text
    return digest(
        "-" if field is None else f"{len(str(field).encode())}:{field}"
        for field in fields
    )


def build_merkle_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [
                digest(levels[-1][start : start + 8])
                for start in range(0, len(levels[-1]), 8)
            ]
        )
    return levels


def build_merkle_proof(levels, position):
    """Yield the left and right sibling hashes at each level below the root."""
    for level in levels[:-1]:
        start = position // 8 * 8
        yield level[start:position], level[position + 1 : start + 8]
        position //= 8


def reference_audit(rows, replica_rows):
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    sections = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    subtrees = [
        build_merkle_levels(list(map(leaf_of, section))) for section in sections
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees])
    replica_leaves = {}
    report = []
    for row in replica_rows:
        replica_leaves.setdefault(row[0], set()).add(leaf_of(row))
    for section_index, (section, subtree) in enumerate(zip(sections, subtrees)):
        for position, (row, leaf) in enumerate(zip(section, subtree[0])):
            proof = [
                *build_merkle_proof(subtree, position),
                *build_merkle_proof(top_tree, section_index),
            ]
            computed_hash = (
                leaf
                if leaf in replica_leaves.get(row[0], ())
                else min(replica_leaves.get(row[0], ()), default=None)
            )
            for left, right in proof:
                computed_hash = computed_hash and digest([*left, computed_hash, *right])
            proof_hash = digest(node for left, right in proof for node in left + right)
            report.append(
                (
                    row[0],
                    leaf,
                    subtree[-1][0],
                    top_tree[-1][0],
                    proof_hash,
                    computed_hash,
                    computed_hash == top_tree[-1][0],
                )
            )
    return report


def collect_tuples(documents_df):
    return [tuple(row[:5]) for row in documents_df.collect()]


def test_manifest_audit_matches_reference(spark, any_data):
    rows = collect_tuples(read_input(spark, any_data, "documents"))
    assert to_multiset(manifest_audit(spark, any_data)) == to_multiset(
        reference_audit(rows, rows)
    )


@pytest.mark.parametrize("tile_levels", [1, 2])
def test_tiling_preserves_hashes_across_partition_and_section_boundaries(
    spark, settings, tile_levels
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    section_sizes = {
        None: 9,
        "": 1,
        "-": 8,
        "a": 513,
        "b": 64,
        "c": 65,
        "é": 2,
        "￿": 7,
        "😀": 1,
        "z": 73,
    }
    rows = [
        (size - i, f"Text {i}", lang, "web", i)
        for lang, size in section_sizes.items()
        for i in range(size)
    ]
    replica_rows = [
        (row[0], row[1].lower() if row[4] % 3 else row[1], *row[2:])
        for row in rows
        if row[0] != 70
    ]
    audit_df = Manifest.build(corpus(spark, rows), tile_levels=tile_levels).audit(
        corpus(spark, replica_rows)
    )
    assert to_multiset(audit_report(audit_df)) == to_multiset(
        reference_audit(rows, replica_rows)
    )


def test_handles_edge_cases(spark):
    rows = collect_tuples(corpus(spark, EDGE_CASE_ROWS))
    audit_df = Manifest.build(make_edge_case_corpus(spark)).audit(
        make_edge_case_corpus(spark)
    )
    assert to_multiset(audit_report(audit_df)) == to_multiset(
        reference_audit(rows, rows)
    )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    [row] = (
        Manifest.build(corpus(spark, ["alone"]))
        .audit(corpus(spark, ["alone"]))
        .collect()
    )
    assert row.leaf == row.subroot == row.root == row.folded_root and row.siblings == []
    empty_manifest = Manifest.build(corpus(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(corpus(spark, ["new"])).isEmpty()
    )


def test_stored_manifest_detects_modified_deleted_and_inserted_rows(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(30)]
    root = Manifest.build(corpus(spark, rows), str(tmp_path)).root
    manifest = Manifest.open(spark, str(tmp_path))
    replica_df = corpus(
        spark, [(0, "forged"), (1, "text 1", "de"), *rows[3:], rows[5], (99, "added")]
    )
    audit_rows = manifest.audit(replica_df).collect()
    assert {
        row.doc_id: row.folded_root is None for row in audit_rows if not row.verified
    } == {0: False, 1: False, 2: True}
    assert sorted(row.doc_id for row in manifest.unrecorded(replica_df).collect()) == [
        0,
        1,
        5,
        99,
    ]
    assert all(
        verify_proof(row.leaf, row.slots, row.siblings, root) for row in audit_rows
    )
    assert not verify_proof(
        audit_rows[1].leaf, audit_rows[0].slots, audit_rows[0].siblings, root
    )


RELEASE = [
    *(
        (doc_id, f"text {doc_id}", "en" if doc_id % 4 else None, "web", 6)
        for doc_id in range(80)
    ),
    *[(7, "copied", "de", "web", 6)] * 24,
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def release(spark):
    return Manifest.build(corpus(spark, RELEASE), tile_levels=1)


def test_inclusion_proofs_for_requested_ids_verify_against_root(spark, release):
    proofs = release.prove(
        corpus(spark, [(doc_id, "") for doc_id in (7, 7, 79, None, 1_000)])
    ).collect()
    expected = [(row[0], leaf_of(row)) for row in RELEASE if row[0] in (7, 79, None)]
    assert to_multiset([row[:2] for row in proofs]) == to_multiset(expected)
    assert all(
        verify_proof(row.leaf, row.slots, row.siblings, release.root) for row in proofs
    )
    assert release.prove(corpus(spark, [])).isEmpty()


def test_changes_since_reports_added_and_removed_rows(spark, release):
    rows = [
        *RELEASE[:40],
        (41, "altered", "en", "web", 6),
        *RELEASE[42:88],
        (99, "added", "fr", "web", 5),
    ]
    deltas = Counter((row[0], leaf_of(row)) for row in rows)
    deltas.subtract((row[0], leaf_of(row)) for row in RELEASE)
    for tile_levels in 1, 2:
        changes_df = Manifest.build(
            corpus(spark, rows), tile_levels=tile_levels
        ).changes_since(release)
        assert to_multiset(changes_df) == to_multiset(
            [(*key, count) for key, count in deltas.items() if count]
        )
    assert release.changes_since(release).isEmpty()


def test_replacing_child_hashes_only_replacement_and_right_siblings(monkeypatch):
    update_sizes = []

    class HasherSpy:
        def __init__(self, state=None):
            self.state = state or sha256()
            self.hexdigest = self.state.hexdigest

        def copy(self):
            return HasherSpy(self.state.copy())

        def update(self, data):
            update_sizes.append(len(data))
            self.state.update(data)

    monkeypatch.setattr(midstates, "sha256", HasherSpy)
    children = [digest(letter) for letter in "abcdefgh"]
    parent = midstates.ParentNode([child.encode() for child in children])
    update_sizes.clear()
    assert parent.replacing(5, digest("x").encode()).decode() == digest(
        [*children[:5], digest("x"), *children[6:]]
    )
    assert sum(update_sizes) == 3 * 64
