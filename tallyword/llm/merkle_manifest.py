"""A Merkle tree manifest that commits to every row of a dataset with one hash and detects modified rows in a copy.

Each row is a leaf. The leaves of a section (e.g. a language) form a tree with a fan-out of eight, and the section
roots (subroots) form a top-level tree. Trees are split into tiles a few levels high, each processed by one task, and
only the nodes at tile boundaries are stored. This scales to any section size and any number of sections.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyword.functions.columns import ColumnOrName, as_column
from tallyword.llm.midstates import (
    FAN_OUT,
    Subtree,
    compute_root,
    tree_height,
    path_from_proof,
)
from tallyword.llm.steps import Columns, map_groups, ensure_parallelism, stored
from tallyword.operators.joins import join_lookup, union_all
from tallyword.operators.numbering import number_in_order
from tallyword.session import ship_package
from tallyword.sources import storage
from tallyword.sources.workspace import WorkingData, new_folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# `position` is the node's index within its tree level, and `peers` is the number of nodes on that level.
_NODE_SCHEMA = "tree bigint, position bigint, peers bigint, digest string"
_PROOF_SCHEMA = "slots array<tinyint>, siblings array<string>, folded_root string"
_TILE_KEY = ["tree", "tile"]


def leaf_hash(fields: Sequence[ColumnOrName]) -> Column:
    """Return the SHA-256 of a row, serializing each field as '<byte length>:<text>', or '-' if it is null."""
    return sha2(concat(*map(_length_prefixed, fields)), 256)


def verify_proof(
    leaf: str, slots: Sequence[int], siblings: Sequence[str], root: str
) -> bool:
    """Return whether a leaf's inclusion proof is valid for `root`. Requires neither Spark nor the manifest."""
    path = path_from_proof(leaf.encode(), slots, map(str.encode, siblings))
    return compute_root(leaf.encode(), path) == root.encode()


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in `folder`. `root` is the hash to publish or sign, or None for an empty table.

    The tier-0 table holds the leaves, and each later tier holds the tile roots of the previous one. The first
    `section_tiers` tiers make up the section trees, the next holds their subroots, and the last holds the root.
    """

    spark: SparkSession
    folder: str
    root: str | None
    fields: Sequence[str]
    tile_levels: int
    section_tiers: int
    tiers: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        section: str = "lang",
        tile_levels: int = 4,
    ) -> "Manifest":
        """Hash the `fields` of every row and write the trees to a new folder. Texts are read once and not shuffled.

        Sections are sorted in byte order and their leaves by doc_id, both with nulls first. Every row becomes a leaf,
        including duplicates, and rows with the same id are sorted by hash. Null and the empty string hash differently,
        texts are hashed in full, and other columns are ignored. A single leaf is its own subroot, and a single subroot
        is the root. A task holds 8 ** `tile_levels` nodes at a time; this setting does not affect any hash.
        """
        if tile_levels < 1:
            raise ValueError("a tile must be at least one level high")
        spark = documents.sparkSession
        tile_size = FAN_OUT**tile_levels
        folder = folder or new_folder(spark, "manifest")
        tiers = []

        def write_tier(nodes: DataFrame) -> DataFrame:
            nodes.write.parquet(f"{folder}/tier-{len(tiers)}")
            tiers.append(
                spark.read.schema(nodes.schema).parquet(f"{folder}/tier-{len(tiers)}")
            )
            return tiers[-1]

        def build_tiers(nodes: DataFrame, num_tiers: int) -> DataFrame:
            for _ in range(num_tiers):
                children = _assign_tiles(
                    write_tier(nodes).select(StructType.fromDDL(_NODE_SCHEMA).names),
                    tile_levels,
                )
                nodes = map_groups(
                    children,
                    _TILE_KEY,
                    partial(_compute_tile_root, tile_levels),
                    _NODE_SCHEMA,
                )
            return nodes

        with WorkingData():
            hashed = _hash_documents(
                documents, fields, col(section).cast("string").alias("section")
            )
            leaves, sections = _assign_leaf_positions(stored(hashed, "leaves"))
            num_sections, max_section_size = sections.agg(
                count("*"), F.max("peers")
            ).first()
            section_tiers = max(1, tree_height(max_section_size or 0, tile_size))
            subroots = build_tiers(leaves, section_tiers).select(
                lit(0).cast("bigint").alias("tree"),
                col("tree").alias("position"),
                lit(num_sections).cast("bigint").alias("peers"),
                "digest",
            )
            root_row = write_tier(
                build_tiers(subroots, tree_height(num_sections, tile_size))
            ).first()

        metadata = {
            "root": root_row and root_row.digest,
            "fields": list(fields),
            "tile_levels": tile_levels,
        }
        metadata |= {"section_tiers": section_tiers, "tiers": len(tiers)}
        storage.write_new_file(
            spark, f"{folder}/manifest.json", json.dumps(metadata).encode()
        )
        return cls(spark, folder, **metadata)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load an existing manifest from `folder`."""
        return cls(
            spark,
            folder,
            **json.loads(storage.read_file(spark, f"{folder}/manifest.json")),
        )

    def audit(self, copy: DataFrame) -> DataFrame:
        """Return one row per leaf, indicating whether `copy` still contains the original row.

        Columns: doc_id, section, leaf, subroot, root; slots and siblings (the inclusion proof, one entry per level);
        folded_root (the root recomputed with the copy's row in place of this leaf); and verified.

        Each leaf is matched to an identical row in the copy, falling back to the row with the same doc_id and the
        smallest hash. With no match, folded_root is null and verified is false. Use `unrecorded` to find added rows.
        """
        copy_leaves = stored(
            _hash_documents(copy, self.fields).distinct(), "presented-leaves"
        )
        min_digests = copy_leaves.groupBy(_length_prefixed("doc_id").alias("id")).agg(
            F.min("digest").alias("least")
        )
        subroots = self._tier(self.section_tiers).selectExpr(
            "position AS tree", "digest AS subroot"
        )

        leaves = self._tier(0).withColumn("id", _length_prefixed("doc_id"))
        leaves = join_lookup(
            leaves,
            copy_leaves.select("digest", lit(True).alias("intact")),
            "digest",
            "left",
        )
        leaves = join_lookup(leaves, stored(min_digests, "presented-ids"), "id", "left")
        resolved = leaves.withColumn(
            "replacement", when(col("intact"), col("digest")).otherwise(col("least"))
        )
        tile_proofs = join_lookup(self._proofs(1), subroots, "tree")
        leaf_proofs = self._descend(
            resolved.drop("id", "intact", "least"), tile_proofs, inherited=["subroot"]
        )

        root = lit(self.root).cast("string")
        return leaf_proofs.select(
            "doc_id",
            "section",
            col("digest").alias("leaf"),
            "subroot",
            root.alias("root"),
            *StructType.fromDDL(_PROOF_SCHEMA).names,
            root.eqNullSafe(col("folded_root")).alias("verified"),
        )

    def unrecorded(self, copy: DataFrame) -> DataFrame:
        """Return doc_id and leaf for the modified or added rows of `copy`, including extra duplicates."""
        manifest_leaves = self._tier(0).select("doc_id", "digest")
        return (
            _hash_documents(copy, self.fields)
            .exceptAll(manifest_leaves)
            .withColumnRenamed("digest", "leaf")
        )

    def prove(self, doc_ids: DataFrame) -> DataFrame:
        """Return inclusion proofs (doc_id, leaf, slots, siblings) for `doc_ids`, in the format `verify_proof` expects.

        No text is needed, and only leaves in the same tiles as the requested ones are hashed. Ids are deduplicated
        and matched null-safely. Unknown ids return no rows.
        """
        ids = doc_ids.select(
            _length_prefixed(col("doc_id").cast("bigint")).alias("id"),
            lit(True).alias("is_chosen"),
        )
        leaves = _assign_tiles(self._tier(0), self.tile_levels).withColumn(
            "id", _length_prefixed("doc_id")
        )
        flagged = join_lookup(
            leaves, stored(ids.distinct(), "chosen-ids"), "id", "left"
        )
        tiles = stored(
            flagged.filter("is_chosen").select(_TILE_KEY).distinct(), "chosen-tiles"
        )
        tile_leaves = (
            join_lookup(flagged, tiles, _TILE_KEY)
            .drop("id", "tile")
            .withColumn("replacement", _null_digest())
        )
        proofs = self._descend(
            tile_leaves, join_lookup(self._proofs(1), tiles, _TILE_KEY)
        ).filter("is_chosen")
        return proofs.select("doc_id", col("digest").alias("leaf"), "slots", "siblings")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff against a `previous` manifest, returning doc_id, leaf and rows_added (negative for deleted rows).

        An update appears as a delete and an insert. No text is needed, and tiles with the same hash in both manifests
        are pruned before leaves are compared. An insert shifts only the later tiles of its own section.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("the two manifests hash different fields")
        sides = {1: self, -1: previous}.items()
        tile_roots = (
            m._tier(1).select(lit(side).alias("side"), *m._tile_below(1), "digest")
            for side, m in sides
        )
        leaves = (
            _assign_tiles(m._tier(0), m.tile_levels).withColumn("side", lit(side))
            for side, m in sides
        )
        aggs = F.sum("side").alias("surplus"), F.min(struct("side", *_TILE_KEY)).alias(
            "first"
        )
        unmatched = (
            union_all(tile_roots)
            .groupBy("digest")
            .agg(*aggs)
            .filter("surplus != 0")
            .select("first.*", "surplus")
        )
        candidates = join_lookup(
            union_all(leaves), stored(unmatched, "changed-tiles"), ["side", *_TILE_KEY]
        )
        diff = candidates.groupBy("doc_id", col("digest").alias("leaf")).agg(
            F.sum("surplus").alias("rows_added")
        )
        return diff.filter("rows_added != 0")

    def _tier(self, tier: int) -> DataFrame:
        schema = (
            _NODE_SCHEMA if tier else f"{_NODE_SCHEMA}, doc_id bigint, section string"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/tier-{tier}")

    def _proofs(self, tier: int) -> DataFrame:
        """Return the proof of each node in a tier, keyed by the (tree, tile) that the node is the root of."""
        nodes = self._tier(tier)
        if tier == self.tiers - 1:
            proofs = nodes.selectExpr(
                "*",
                "array()::ARRAY<TINYINT> AS slots",
                "array()::ARRAY<STRING> AS siblings",
            )
        else:
            proofs = self._descend(
                nodes.withColumn("replacement", _null_digest()), self._proofs(tier + 1)
            )
        return proofs.select(*self._tile_below(tier), "slots", "siblings")

    def _tile_below(self, tier: int) -> list[Column]:
        # A subroot's position in the top-level tree (tree 0) is the id of its own section tree.
        tree_col, tile_col = (
            ("position", "tree") if tier == self.section_tiers else ("tree", "position")
        )
        return [col(tree_col).alias("tree"), col(tile_col).alias("tile")]

    def _descend(
        self, nodes: DataFrame, above: DataFrame, inherited: Sequence[str] = ()
    ) -> DataFrame:
        """Extend the tile root proofs in `above` to `nodes`. Cogrouping shuffles each once per tile, not per node."""
        ship_package(self.spark)
        schema = StructType(
            [
                *nodes.schema,
                *(above.schema[name] for name in inherited),
                *StructType.fromDDL(_PROOF_SCHEMA),
            ]
        )
        cogrouped = (
            _assign_tiles(nodes, self.tile_levels)
            .groupBy(_TILE_KEY)
            .cogroup(above.groupBy(_TILE_KEY))
        )
        build_proofs = partial(_build_tile_proofs, self.tile_levels, inherited)
        return cogrouped.applyInArrow(
            lambda tile, proof: build_proofs(tile, proof), schema
        )


def _length_prefixed(field: ColumnOrName) -> Column:
    text = as_column(field).cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def _null_digest() -> Column:
    return lit(None).cast("string")


def _hash_documents(
    documents: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    df = ensure_parallelism(
        documents.select(
            col("doc_id").cast("bigint"), *extra_cols, struct(*fields).alias("row")
        )
    )
    return df.withColumn(
        "digest", leaf_hash([col("row")[field] for field in fields])
    ).drop("row")


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaf nodes and one row per section. Positions in all trees derive from one global row numbering."""
    numbered = number_in_order(
        leaves, ["section", "doc_id", "digest"], "number"
    ).withColumn("name", _length_prefixed("section"))
    section_ranges = numbered.groupBy("name").agg(
        F.min("number").alias("first"), count("*").alias("peers")
    )
    sections = number_in_order(section_ranges, ["first"], "tree").withColumn(
        "tree", col("tree") - 1
    )
    joined = join_lookup(
        numbered,
        sections,
        "name",
        rows_per_key=sections.withColumnRenamed("peers", "count"),
    )
    position = (col("number") - col("first")).alias("position")
    return (
        joined.select("tree", position, "peers", "digest", "doc_id", "section"),
        sections,
    )


def _assign_tiles(nodes: DataFrame, tile_levels: int) -> DataFrame:
    return nodes.withColumn("tile", expr(f"position DIV {FAN_OUT**tile_levels}"))


def _build_subtree(tile: pa.Table | pa.RecordBatch, tile_levels: int) -> Subtree:
    return Subtree(
        _as_bytes(tile["digest"]),
        min(tile_levels, tree_height(tile["peers"][0].as_py())),
    )


def _compute_tile_root(tile_levels: int, tile: pa.RecordBatch) -> Columns:
    digest = _build_subtree(tile.sort_by("position"), tile_levels).digest.decode()
    num_tiles = -(-tile["peers"][0].as_py() // FAN_OUT**tile_levels)
    return {
        "tree": tile["tree"][:1],
        "position": tile["tile"][:1],
        "peers": [num_tiles],
        "digest": [digest],
    }


def _build_tile_proofs(
    tile_levels: int, inherited: Sequence[str], tile: pa.Table, above: pa.Table
) -> pa.Table:
    """Build a proof for each node in a tile. Each ancestor is hashed once, and replacements reuse its midstates."""
    tile, [proof] = tile.sort_by("position").drop_columns("tile"), above.to_pylist()
    subtree = _build_subtree(tile, tile_levels)
    upper_path = path_from_proof(
        subtree.digest, proof["slots"], map(str.encode, proof["siblings"])
    )
    paths = [subtree.path(position) + upper_path for position in range(len(tile))]
    recomputed_roots = [
        node and compute_root(node, path)
        for node, path in zip(_as_bytes(tile["replacement"]), paths)
    ]
    new_columns = {
        **{name: pa.repeat(above[name][0], len(tile)) for name in inherited},
        "slots": pa.array(
            [[slot for _, slot in path] for path in paths], pa.list_(pa.int8())
        ),
        "siblings": pa.array(
            [[parent.siblings[slot] for parent, slot in path] for path in paths],
            pa.list_(pa.utf8()),
        ),
        "folded_root": pa.array(recomputed_roots, pa.utf8()),
    }
    return pa.table(dict(zip(tile.column_names, tile.columns)) | new_columns)


def _as_bytes(digests: pa.ChunkedArray) -> list[bytes | None]:
    return digests.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
