"""Exact k-nearest-neighbor search on binary codes, using incremental multi-index hashing with partitioned tables.

Each hash table is partitioned into cells by the prefix bits of its segment, and a task processes one cell. Each round
increases the search radius by one bit. Only unresolved queries are shuffled, and only to cells within that radius.
They carry their current k-th distance as an upper bound for pruning. If the tables fit in a single task, no shuffle
is needed between rounds.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    get,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyword.functions.columns import ColumnOrName, as_column
from tallyword.llm.arrays import factorize, slice_by_weight, concat_ranges
from tallyword.llm.multi_index import PROBES_PER_CHUNK, Layout, MultiIndex, bit_masks
from tallyword.llm.steps import Columns, map_batches, map_groups, stored
from tallyword.llm.texts import list_array, to_utf8_buffers
from tallyword.operators.joins import join_lookup, union_all
from tallyword.operators.ranking import top_per_group
from tallyword.operators.tiles import compare_in_tiles

_CELL_SCHEMA = "id bigint, code binary, cells array<bigint>"
_HIT_SCHEMA = "query_id bigint, id bigint, distance int"
_HIT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.int32()}
)


def sign_code(vector: ColumnOrName, dimensions: int) -> Column:
    """Quantize the first `dimensions` components of a vector to one bit each, set if the component is positive.

    Null, NaN and missing components map to 0. Returns null for a null or empty vector.
    """
    values = as_column(vector)

    def hex_digit(position: Column) -> Column:
        components = (
            nanvl(get(values, 4 * position + bit), lit(0.0)) for bit in range(4)
        )
        return F.hex(
            sum(
                when(value > 0, 8 >> bit).otherwise(0)
                for bit, value in enumerate(components)
            )
        )

    positions = sequence(lit(0), lit(2 * max(1, math.ceil(dimensions / 8)) - 1))
    return when(
        size(values) > 0, unhex(array_join(transform(positions, hex_digit), ""))
    )


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 19,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Find the `k` nearest rows of `corpus` for each query by Hamming distance.

    Both inputs need an integer id and a binary code column; other columns are ignored. Rows with a null id or a null
    or empty code are dropped, and the remaining codes must have the same length. Input rows are deduplicated.

    Returns query_id, rank (1-based), id and distance. Ties are broken by lowest id, and a query that is in the corpus
    matches itself. A query id with several codes gets the best hits across all of them. If the corpus has fewer than
    `k` rows, all are returned. An empty input gives an empty result.

    `shard_rows` and `block_rows` are approximate limits on corpus rows and queries per task. Neither affects the
    result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(lit(is_query).alias("is_query"), col("id").cast("bigint"), "code")
        for df, is_query in ((corpus, False), (queries, True))
    ]
    codes = stored(
        inputs[0]
        .union(inputs[1])
        .filter("id IS NOT NULL AND length(code) > 0")
        .distinct(),
        "codes",
    )
    n_rows, n_queries, min_length, max_length = codes.selectExpr(
        "count_if(NOT is_query)",
        "count_if(is_query)",
        "min(length(code))",
        "max(length(code))",
    ).first()
    if min_length != max_length:
        raise ValueError("the codes differ in length")

    if n_rows > shard_rows:
        layout = Layout.of(8 * max_length, n_rows, math.ceil(n_rows / shard_rows))
        hits = _search_cells(codes, layout, k, shard_rows, block_rows)
    else:
        parallelism = min(
            codes.sparkSession.sparkContext.defaultParallelism, n_queries // 64
        )
        hits = _search_whole_tables(
            codes, k, max(1, parallelism, math.ceil(n_queries / block_rows))
        )
    return hits.select("query_id", "rank", "id", "distance")


def _search_cells(
    codes: DataFrame, layout: Layout, k: int, shard_rows: int, block_rows: int
) -> DataFrame:
    """Search the partitioned hash tables with an increasing radius until every query is resolved.

    Each round shuffles every row once per table. Skewed cells with too many rows or queries are split into tiles.
    """
    # Among rows with the same code, only the k with the lowest ids can be hits.
    candidates = top_per_group(
        codes.filter("NOT is_query"), ["code"], ["id"], k, "copy"
    ).select("id", "code")
    tables = stored(
        map_batches(
            candidates, partial(_place, layout), f"{_CELL_SCHEMA}, segment int"
        ),
        "segment-tables",
    )
    max_distance = sum(layout.widths)
    pending = codes.filter("is_query").select(
        "id", "code", lit(max_distance).alias("bar")
    )
    carried = []
    resolved = []
    kth_distance = F.max(when(col("rank") == k, col("distance"))).over(
        Window.partitionBy("query_id")
    )
    for radius in count():
        route_fn = partial(_route_to_cells, layout, radius)
        search_fn = partial(_search_cell, layout, radius, k)
        routed = map_batches(pending, route_fn, f"{_CELL_SCHEMA}, bar int")
        hits = compare_in_tiles(
            routed, tables, search_fn, _HIT_SCHEMA, block_rows, shard_rows
        )
        top_k = _ranked(union_all([hits, *carried]), k).withColumn(
            "bar", coalesce(kth_distance, lit(max_distance))
        )
        top_k = stored(top_k, "hits")
        is_pending = col("bar") >= (radius + 1) * layout.tables
        resolved.append(top_k.filter(~is_pending))
        carried = [top_k.filter(is_pending).select(hits.columns)]
        bounds = top_k.filter("rank = 1").select(col("query_id").alias("id"), "bar")
        pending = join_lookup(pending.drop("bar"), bounds, "id", "left").fillna(
            {"bar": max_distance}
        )
        if (pending := stored(pending.filter(is_pending), "open-queries")).isEmpty():
            return union_all(resolved)


def _place(layout: Layout, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, batches):
        ones = np.ones(len(batch), np.int32)
        for table, cells in enumerate(layout.cells(_as_matrix(batch["code"])).T):
            yield {
                "id": batch["id"],
                "code": batch["code"],
                "segment": table * ones,
                "cells": list_array(cells, ones),
            }


def _route_to_cells(
    layout: Layout, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    masks = np.concatenate(
        [bit_masks(layout.prefix, bits) for bits in range(radius + 1)]
    )
    for batch in batches:
        probe_counts = np.full(len(batch), layout.tables * len(masks))
        for chunk in slice_by_weight(probe_counts, PROBES_PER_CHUNK):
            cells = layout.cells(_as_matrix(batch["code"][chunk]))[:, :, None] ^ masks
            columns = {name: batch[name][chunk] for name in batch.column_names}
            yield columns | {"cells": list_array(cells.ravel(), probe_counts[chunk])}


def _search_cell(
    layout: Layout, radius: int, k: int, queries: pa.Table, corpus: pa.Table
) -> pa.Table:
    if not len(queries) or not len(corpus):
        return _HIT_ARROW_SCHEMA.empty_table()
    queries, corpus = (
        pa.concat_batches(side.to_batches()) for side in (queries, corpus.sort_by("id"))
    )
    index = MultiIndex(_as_matrix(corpus["code"]), layout)
    table = corpus["segment"][0].as_py()
    query_idx, hit_idx, dists = index.found_at(
        _as_matrix(queries["code"]), k, table, radius, queries["bar"].to_numpy()
    )
    return pa.table(
        [queries["id"].take(query_idx), corpus["id"].take(hit_idx), dists],
        schema=_HIT_ARROW_SCHEMA,
    )


def _search_whole_tables(codes: DataFrame, k: int, n_blocks: int) -> DataFrame:
    """Search a corpus that fits in a single task by replicating it to every query block."""
    block = array(pmod(xxhash64("id", "code"), lit(n_blocks)))
    blocks = sequence(lit(0), lit(n_blocks - 1))
    assigned = codes.withColumn(
        "block", explode(when(col("is_query"), block).otherwise(blocks))
    )
    return _ranked(
        map_groups(assigned, ["block"], partial(_search_block, k=k), _HIT_SCHEMA), k
    )


def _search_block(block: pa.RecordBatch, k: int) -> Columns:
    queries = block.filter(block["is_query"])
    corpus = block.filter(pc.invert(block["is_query"])).sort_by("id")
    if not len(queries) or not len(corpus):
        return {"query_id": [], "id": [], "distance": []}
    group_ids = factorize(corpus["code"])
    order = np.argsort(group_ids, kind="stable")
    candidates = corpus.take(
        np.sort(order[concat_ranges(0, np.bincount(group_ids)) < k])
    )

    query_idx, hit_idx, dists = MultiIndex(_as_matrix(candidates["code"])).nearest(
        _as_matrix(queries["code"]), k
    )
    return {
        "query_id": queries["id"].take(query_idx),
        "id": candidates["id"].take(hit_idx),
        "distance": dists,
    }


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["query_id"], ["distance", "id"], k, "rank")


def _as_matrix(codes: pa.Array) -> np.ndarray:
    return to_utf8_buffers(codes)[0].reshape(len(codes), -1)
