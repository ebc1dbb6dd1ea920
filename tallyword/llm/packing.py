"""Document packing into nearly full training sequences with balanced compute cost.

With attention masked at document boundaries, a sequence of one long document costs more than one of many short ones,
and a training step waits for its most expensive sequence. Documents are therefore assigned longest first to the
lowest-cost sequence with room (LPT scheduling; Graham, 1969). They are hash-partitioned into pools of bounded size,
each packed by one task.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyword.llm.arrays import lengths_to_offsets
from tallyword.llm.repeated_rows import with_copy_numbers
from tallyword.llm.steps import Columns, map_groups, total_text_bytes
from tallyword.llm.texts import binary_array
from tallyword.llm.token_ids import encoder_for
from tallyword.llm.vocabularies import BYTE_TOKENIZER, read_vocabulary

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    cost double, ids binary"""
_BYTES_PER_DOCUMENT = 64


class Piece(NamedTuple):
    """A span of `length` tokens beginning at `start` in a document, placed at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def training_cost(n_tokens: int | np.ndarray, model_width: int) -> float | np.ndarray:
    """Estimate the compute cost of a piece, in units of one token's dense-layer cost.

    For model width w, dense layers take 24 w^2 FLOPs per token and attention takes 4 w per token pair.
    """
    return n_tokens + n_tokens * n_tokens / (6 * model_width)


def pack_sequences(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    model_width: int = 1024,
    slack: float = 0.01,
    pool_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per document piece: doc_id, start, length, doc_tokens, sequence_id, offset, cost and ids (as
    little-endian 32-bit integers). Each full chunk of `capacity` tokens gets its own sequence. A document's remainder
    is split only if it fits in no sequence; `slack` is the fraction of padding allowed to make such splits rare.

    A null or empty text produces only `end_id`. All rows are packed, including duplicates and those with a null doc_id.
    Ties are broken by doc_id and then text, so the result is independent of input order and partitioning. Sequence ids
    may have gaps. Even a very long text is tokenized by a single task. Other columns are ignored, and empty input
    returns no rows.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive and slack not negative")
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path, BYTE_TOKENIZER)
    )
    n_pools = max(
        1, math.ceil(total_text_bytes(documents, _BYTES_PER_DOCUMENT) / pool_bytes)
    )

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, counts = encoder_for(vocab_broadcast.value).encode(pool["text"])
        ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype(
            "<u4", copy=False
        )
        counts = counts + 1
        pieces = Piece(
            *np.array(
                sorted(pack_balanced(counts.tolist(), capacity, model_width, slack))
            ).T
        )
        return {
            **pieces._asdict(),
            "doc_id": pool["doc_id"].take(pieces.document),
            "doc_tokens": counts[pieces.document],
            "sequence_id": pieces.sequence * n_pools + pool["pool"][0].as_py(),
            "cost": training_cost(pieces.length, model_width),
            "ids": binary_array(
                ids.view(np.uint8), 4 * lengths_to_offsets(pieces.length)
            ),
        }

    numbered = with_copy_numbers(documents.select("doc_id", "text"))
    pooled = numbered.select(
        pmod(xxhash64(*numbered.columns), lit(n_pools)).alias("pool"), "doc_id", "text"
    )
    return map_groups(pooled, ["pool"], pack_pool, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered token ids, piece `lengths` for the attention mask, and cost."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("cost").alias("cost")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.length").alias("lengths"), "cost"
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, model_width: int, slack: float
) -> Iterator[Piece]:
    """Assign documents of the given lengths, longest first, to the lowest-cost sequence with enough room."""
    n_full = 0
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield Piece(document, start, capacity, n_full, 0)
            n_full += 1

    remainders = [
        (-rem, document, length - rem)
        for document, length in enumerate(lengths)
        if (rem := length % capacity)
    ]
    heapq.heapify(remainders)
    min_sequences = sum(length % capacity for length in lengths) / capacity
    n_sequences = max(math.ceil(min_sequences), math.floor(min_sequences * (1 + slack)))
    # Sequences stay in `space_heap`, ordered by free space, until the current piece fits; then they move to `cost_heap`.
    space_heap = [(0, 0.0, n_full + i) for i in range(n_sequences)]
    cost_heap = []
    while remainders:
        neg_length, document, start = heapq.heappop(remainders)
        while space_heap and space_heap[0][0] - neg_length <= capacity:
            used, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, used, sequence))
        if cost_heap:
            cost, used, sequence = heapq.heappop(cost_heap)
        else:
            used, cost, sequence = heapq.heappop(space_heap)
        length = min(-neg_length, capacity - used)
        yield Piece(document, start, length, sequence, used)
        heapq.heappush(
            space_heap,
            (used + length, cost + training_cost(length, model_width), sequence),
        )
        if length < -neg_length:
            heapq.heappush(remainders, (neg_length + length, document, start + length))
