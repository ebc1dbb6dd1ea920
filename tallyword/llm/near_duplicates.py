"""Near-duplicate document clustering using similarity sketches, LSH banding and exact verification.

Candidate pairs are never materialized. Documents that share a band are grouped into neighbourhoods, whose texts are
compared in tiles of bounded size. Each tile emits only enough edges to connect the similar documents it finds.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from tallyword.llm.arrays import hash_columns
from tallyword.llm.components import connected_components
from tallyword.llm.repeated_rows import deduplicate_rows
from tallyword.llm.shingles import ShingleSets
from tallyword.llm.steps import Columns, map_groups, map_texts, stored
from tallyword.llm.texts import list_array
from tallyword.operators.joins import join_lookup, narrowed_to, union_all
from tallyword.operators.ranking import first_per_group
from tallyword.sources.workspace import WorkingData

# Fixed overhead per text: comparisons grow with the number of texts in a tile, however short they are.
_BYTES_PER_TEXT = 512
# Caps replication of a neighbourhood's root document, which happens in a single task. The cross-block pass finds any
# edges missed as a result.
_FOUNDER_BLOCKS = 4096
# Replicating a text to this many tiles is cheaper than counting and ranking its shingles for prefix filtering.
_FEW_BLOCKS = 4
_MISSED_PAIRS, _LONGEST_BAND = 1 / 250_000, 16


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 32,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns doc_id, n_shingles, component_id (the smallest doc_id in the connected component) and kept (whether doc_id
    equals component_id). Every match is verified on the full sets. Each of the `bands` is as long as possible while
    keeping the false negative rate at the threshold below 1 in 250,000. `block_bytes` bounds the text per task.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width` words is one
    shingle. Null or blank texts have no shingles and never match. Rows with a null doc_id never match either, and are
    kept with a null component_id. Rows that share an id each get an output row, but count as one document with their
    combined edges. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    verifier = _Verifier(
        Fraction(threshold).limit_denominator(10_000), width, block_bytes
    )
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketch_fn = partial(
        _compute_sketches,
        width=width,
        bands=bands,
        band_size=_band_size(threshold, bands),
    )
    with WorkingData() as working_data:
        sketches = map_texts(
            texts, sketch_fn, "n_shingles bigint, digest binary, buckets array<bigint>"
        )
        return working_data.keep(
            stored(
                _build_duplicate_groups(stored(sketches, "sketches"), texts, verifier),
                "duplicate-groups",
            )
        )


def _build_duplicate_groups(
    sketches: DataFrame, texts: DataFrame, verifier: "_Verifier"
) -> DataFrame:
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = stored(
        first_per_group(valid_sketches, ["digest"], ["doc_id"]), "distinct-sets"
    )
    originals = distinct_sets.select("digest", col("doc_id").alias("original"))
    exact_edges = join_lookup(
        valid_sketches.select("digest", "doc_id"), originals, "digest"
    ).select("doc_id", "original")

    assignments = _assign_neighbourhoods(
        distinct_sets.select(explode("buckets").alias("bucket"), "doc_id")
    )
    members = _with_texts(assignments, texts, verifier.block_bytes)
    parents = connected_components(
        exact_edges.union(verifier.links_within_blocks(members))
    )
    if cross_block_edges := verifier.links_across_blocks(
        members.filter("blocks > 1"), parents
    ):
        parents = connected_components(union_all([parents, *cross_block_edges]))

    return _with_component(sketches.select("doc_id", "n_shingles"), parents).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _band_size(threshold: float, bands: int) -> int:
    sizes = range(1, _LONGEST_BAND + 1)
    return max(
        (size for size in sizes if (1 - threshold**size) ** bands < _MISSED_PAIRS),
        default=1,
    )


def _compute_sketches(
    batch: pa.RecordBatch, width: int, bands: int, band_size: int
) -> Columns:
    shingle_sets = ShingleSets(batch["text"], width)
    band_signatures = shingle_sets.sketches(bands * band_size).reshape(-1, band_size)
    buckets = hash_columns(band_signatures.T, len(band_signatures)).view(np.int64)
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": shingle_sets.digests(),
        "buckets": list_array(buckets, np.full(len(batch), bands)),
    }


def _assign_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Map (bucket, doc_id) to materialized (neighbourhood, doc_id) rows, so a bucket's members share a neighbourhood.

    A bucket's leader is its smallest doc_id. Each bucket is assigned to the smallest leader of any bucket containing
    its own leader. This merges the many buckets that similar documents share, so texts rarely need replicating.
    """
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = stored(id_ranges.filter("leader < last").drop("last"), "bucket-leaders")
    doc_leaders = stored(
        join_lookup(entries, leaders, "bucket").select("leader", "doc_id").distinct(),
        "followers",
    )
    leader_roots = (
        doc_leaders.groupBy("doc_id")
        .agg(F.min("leader"))
        .toDF("leader", "neighbourhood")
    )
    assignments = join_lookup(
        doc_leaders, stored(leader_roots, "homes"), "leader"
    ).select("neighbourhood", "doc_id")
    return stored(assignments.distinct(), "candidates")


def _with_texts(
    assignments: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Add the text, a `member` hash of doc_id and text, its weight in bytes, and the neighbourhood's block count."""
    member_columns = {
        "member": xxhash64("doc_id", "text"),
        "weight": octet_length("text") + _BYTES_PER_TEXT,
    }
    distinct_texts = deduplicate_rows(
        narrowed_to(texts, assignments, "doc_id")
    ).dropna()
    members = stored(
        distinct_texts.join(assignments, "doc_id").withColumns(member_columns),
        "neighbourhoods",
    )
    block_counts = members.groupBy("neighbourhood").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    return join_lookup(
        members, stored(block_counts, "neighbourhood-sizes"), "neighbourhood"
    )


def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = join_lookup(rows, parents.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _spans_multiple_components() -> Column:
    return (F.min("component_id") < F.max("component_id")).alias("is_divided")


def _block_id(block_count_col: str, dealing: int = 0) -> Column:
    return pmod(xxhash64("member", lit(dealing)), col(block_count_col))


class _Verifier:
    """Finds near-duplicate edges within neighbourhoods by comparing full shingle sets."""

    def __init__(self, threshold: Fraction, width: int, block_bytes: int):
        self.threshold = threshold
        self.width = width
        self.block_bytes = block_bytes

    def links_within_blocks(self, members: DataFrame) -> DataFrame:
        """Return edges that fully resolve single-block neighbourhoods and connect most of each larger one.

        Larger neighbourhoods are hash-partitioned twice with different salts so that their blocks overlap. The root
        document, whose doc_id is the neighbourhood id, is replicated to many of the blocks.
        """
        root_blocks = sequence(lit(0), least("blocks", lit(_FOUNDER_BLOCKS)) - 1)
        tiles = (
            when(col("doc_id") == col("neighbourhood"), root_blocks)
            .when(
                col("blocks") > 1,
                array(
                    _block_id("blocks"), col("blocks") + _block_id("blocks", dealing=1)
                ),
            )
            .otherwise(array(lit(0)))
        )
        return self._links(members.withColumn("component_id", col("doc_id")), tiles)

    def links_across_blocks(
        self, members: DataFrame, parents: DataFrame
    ) -> list[DataFrame]:
        """Return the remaining edges of multi-block neighbourhoods, in up to two DataFrames.

        Each such edge involves an outlier: a member outside the largest component. Outliers that fit in a few blocks
        are compared with all members, at a cost linear in the member count. With more outliers the cost would become
        quadratic, so those neighbourhoods are first regrouped by prefix filtering.
        """
        if members.isEmpty():
            return []
        labelled = _with_component(members, parents).drop("blocks")
        weights = labelled.groupBy("neighbourhood", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        outliers = weights.groupBy("neighbourhood").agg(
            (F.sum("weight") - F.max("weight")).alias("strays")
        )
        unresolved = stored(outliers.filter("strays > 0"), "divided-neighbourhoods")
        max_bytes = _FEW_BLOCKS * self.block_bytes

        def get_members(neighbourhoods: DataFrame) -> DataFrame:
            return join_lookup(
                labelled, neighbourhoods.select("neighbourhood"), "neighbourhood"
            )

        edges = []
        if not (
            mostly_connected := unresolved.filter(col("strays") <= max_bytes)
        ).isEmpty():
            edges.append(
                self._links_between(
                    get_members(mostly_connected).withColumn(
                        "may_be_smaller", lit(True)
                    )
                )
            )
        if not (fragmented := unresolved.filter(col("strays") > max_bytes)).isEmpty():
            if (regrouped := self._regrouped(get_members(fragmented))) is not None:
                edges.append(self._links_between(regrouped))
        return edges

    def _regrouped(self, members: DataFrame) -> DataFrame | None:
        """Regroup members by their rarest shingles, separating those that only share boilerplate.

        Returns None if no candidates remain.
        """
        unresolved = stored(
            members.drop("neighbourhood").dropDuplicates(["member"]),
            "unsettled-members",
        )
        entries = self._prefix_entries(unresolved)
        if entries.isEmpty():
            return None
        flags = entries.groupBy("doc_id").agg(
            bool_or("may_be_smaller").alias("may_be_smaller")
        )
        return stored(
            unresolved.join(
                _assign_neighbourhoods(entries).join(flags, "doc_id"), "doc_id"
            ),
            "regrouped",
        )

    def _links_between(self, labelled: DataFrame) -> DataFrame:
        """Return the edges between different components of each neighbourhood.

        Two groups need no internal comparisons: the largest component, and members that can only be the larger set of
        a pair. The group with the greater weight forms the inner blocks, which are compared only with outer blocks.
        All other members form the outer blocks, which are compared with every block.
        """
        weights = labelled.groupBy("neighbourhood", "component_id").agg(
            F.sum("weight").alias("weight"),
            expr("sum(if(may_be_smaller, 0, weight))").alias("larger"),
        )
        inner_weight = greatest(F.max("weight"), F.sum("larger"))
        tile_plans = weights.groupBy("neighbourhood").agg(
            when(
                F.max("weight") == inner_weight, max_by("component_id", "weight")
            ).alias("largest"),
            ceil((F.sum("weight") - inner_weight) / self.block_bytes).alias(
                "outer_blocks"
            ),
            ceil(inner_weight / self.block_bytes).alias("inner_blocks"),
        )
        tile_plans = stored(tile_plans.filter("outer_blocks > 0"), "tilings")

        is_inner = coalesce(
            col("component_id") == col("largest"), ~col("may_be_smaller")
        )
        block = when(
            is_inner, col("outer_blocks") + _block_id("inner_blocks")
        ).otherwise(_block_id("outer_blocks"))
        paired_blocks = sequence(
            lit(0),
            col("outer_blocks") + when(is_inner, 0).otherwise(col("inner_blocks")) - 1,
        )
        tiles = transform(
            paired_blocks,
            lambda other: shiftleft(least(block, other), 32) + greatest(block, other),
        )
        return self._links(join_lookup(labelled, tile_plans, "neighbourhood"), tiles)

    def _prefix_entries(self, members: DataFrame) -> DataFrame:
        """Apply prefix filtering (Xiao et al., 2008) and return materialized (bucket, doc_id, may_be_smaller) rows.

        Each bucket is a shingle, and any two similar members of different components share a bucket. The overlap of
        two sets is limited to their rarest shared shingle plus the more frequent ones. For the smaller set, these must
        be nearly all of its shingles; `may_be_smaller` flags the entries where that holds.
        """

        def extract_shingles(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets(batch["text"], self.width)
            return {
                "size": sets.sizes,
                "shingles": list_array(sets.hashes.view(np.int64), sets.sizes),
            }

        sets = map_texts(
            members,
            extract_shingles,
            "size bigint, shingles array<bigint>",
            ["doc_id", "member", "component_id"],
        )
        exploded = sets.withColumn("bucket", explode("shingles")).drop("shingles")
        shared = stored(
            exploded.groupBy("bucket").count().filter("count > 1"), "shared-shingles"
        )
        frequency_rank = row_number().over(
            Window.partitionBy("member").orderBy(desc("count"), "bucket")
        )
        ranked = join_lookup(
            exploded, shared, "bucket", rows_per_key=shared
        ).withColumn("common", frequency_rank)

        (numer, denom), max_overlap, size = (
            self.threshold.as_integer_ratio(),
            col("common").cast("long"),
            col("size"),
        )
        may_be_smaller = (
            denom * max_overlap >= numer * (2 * size - max_overlap)
        ).alias("may_be_smaller")
        prefixes = ranked.filter(denom * max_overlap >= numer * size)
        prefixes = stored(
            prefixes.select("bucket", "doc_id", "component_id", may_be_smaller),
            "prefixes",
        )
        buckets = prefixes.groupBy("bucket").agg(
            _spans_multiple_components(), bool_or("may_be_smaller").alias("has_smaller")
        )
        candidate_buckets = stored(
            buckets.filter("is_divided AND has_smaller").select("bucket"),
            "prefix-buckets",
        )
        return stored(
            join_lookup(prefixes, candidate_buckets, "bucket").drop("component_id"),
            "prefix-entries",
        )

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        def find_edges(tile: pa.RecordBatch) -> Columns:
            old_labels = tile["component_id"].to_numpy()
            new_labels = ShingleSets(tile["text"], self.width).merge_similar(
                old_labels, self.threshold
            )
            return {
                "node": old_labels[old_labels != new_labels],
                "parent": new_labels[old_labels != new_labels],
            }

        tiled = members.select(
            "neighbourhood", explode(tiles).alias("tile"), "component_id", "text"
        )
        return map_groups(
            tiled, ["neighbourhood", "tile"], find_edges, "node bigint, parent bigint"
        )
