"""Exact substring deduplication using a suffix array (Lee et al., 2022).

The suffix array is partitioned by anchor, so suffixes with a long common prefix are processed by the same task:

1. Shuffle only the anchors. A segment whose anchor is unique in the corpus has no duplicates and is filtered out.
2. Shuffle the bytes of the remaining segments, deduplicated within each batch. Skewed anchors, which many segments
   share, are partitioned further by the hash of each full window.
3. Sort each anchor's suffixes with a deep-shallow sort. Among equal windows, all but the earliest are duplicates.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, lit, struct

from tallyword.llm.anchors import MAX_WINDOW_BYTES, compute_anchor_segments
from tallyword.llm.arrays import (
    changes,
    factorize,
    first_occurrence_mask,
    mix_hash,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
    sums,
)
from tallyword.llm.blocks import Batches, shuffle_records
from tallyword.llm.repeated_rows import deduplicate_rows
from tallyword.llm.steps import (
    Columns,
    map_texts,
    ensure_parallelism,
    stored,
    total_text_bytes,
)
from tallyword.llm.suffix_sorting import sort_suffixes
from tallyword.llm.texts import (
    binary_array,
    hash_slices,
    rebatch_by_text_size,
    list_array,
    to_utf8_buffers,
)
from tallyword.operators.joins import join_lookup

_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SEGMENT_COLUMNS = [*_POSITION_KEY, "windows", "anchor", "periodic"]
_RESULT_SCHEMA = (
    "spans array<struct<start: bigint, end: bigint>>, n_bytes bigint, n_removed bigint"
)
_WINDOWS_PER_SORT = 1 << 17
_CHUNK_BYTES = 1 << 20


def remove_repeated_spans(
    documents: DataFrame,
    length: int = 100,
    keep: Sequence[str] = ("doc_id",),
    as_text: bool = False,
    bucket_bytes: int = 16 << 20,
    crowded_segments: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    Occurrences are ordered by doc_id, then by byte offset. Substrings may overlap, never cross documents, and are
    matched against the original input. The output contains the `keep` columns, the removed `spans` (maximal half-open
    byte ranges), n_bytes, n_removed and the `kept` bytes, which may include partial UTF-8 characters. With `as_text`,
    partial characters are dropped and `kept` is a string, or null if the input text was null.

    Null text is treated as empty, and text shorter than `length` is unchanged. Rows with a null doc_id cannot be
    ordered, so they are left unchanged and excluded from matching. Rows with the same id and text count as one
    document and each get its result. Different texts with the same id are ordered by hash. Long texts are searched in
    full, with their segments spread across tasks. Columns outside `keep` are ignored, and empty input returns no rows.

    Each task sorts the suffixes from about `bucket_bytes` of text, and anchors with more than `crowded_segments`
    segments are split to reduce skew. Neither setting changes the result.
    """
    if not 0 < length <= MAX_WINDOW_BYTES:
        raise ValueError(f"length must be from 1 to {MAX_WINDOW_BYTES}")
    key_columns = col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias(
        "variant"
    )
    texts = deduplicate_rows(
        documents.select(*key_columns, "text").filter(col("doc_id").isNotNull())
    )
    buckets = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_text_bytes(texts) / bucket_bytes),
    )

    segments = _segments_with_shared_anchors(texts, length, buckets, crowded_segments)
    duplicate_spans = shuffle_records(
        _sort_deterministically(texts.join(segments, _DOCUMENT_KEY)),
        partial(_emit_segments, length=length, buckets=buckets),
        buckets,
        partial(_find_repeats, length=length),
        "doc_id bigint, variant int, start int, end int",
    )
    doc_spans = duplicate_spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("covered")
    )
    joined = documents.select(struct(*keep).alias("own"), *key_columns, "text").join(
        stored(doc_spans, "repeats"), _DOCUMENT_KEY, "left"
    )
    schema = f"{_RESULT_SCHEMA}, kept {'string' if as_text else 'binary'}"
    result = map_texts(
        joined,
        partial(_remove_spans, as_text=as_text),
        schema,
        keep=["own"],
        inputs=["text", "covered"],
    )
    new_columns = result.columns[1:]
    return result.select(
        *(
            result["own"][name].alias(name)
            for name in keep
            if name.lower() not in new_columns
        ),
        *new_columns,
    )


def _segments_with_shared_anchors(
    texts: DataFrame, length: int, buckets: int, crowded_segments: int
) -> DataFrame:
    """Return, for each document, the list of segments that may contain a duplicate window."""
    candidates = shuffle_records(
        _sort_deterministically(ensure_parallelism(texts)),
        partial(_emit_anchors, length=length, buckets=buckets),
        buckets,
        _filter_shared_anchors,
        "doc_id bigint, variant int, start int, windows int, anchor bigint, periodic boolean",
    )
    shared = stored(candidates, "shared-anchors")
    anchor_load = shared.groupBy("anchor").agg(
        F.sum(ceil(col("windows") / length)).alias("segments")
    )
    skewed = anchor_load.filter(col("segments") > crowded_segments).select(
        "anchor", lit(True).alias("crowded")
    )
    segment = struct(
        "start",
        "windows",
        "anchor",
        "periodic",
        col("crowded").isNotNull().alias("crowded"),
    )
    flagged = join_lookup(shared, stored(skewed, "crowded-anchors"), "anchor", "left")
    return flagged.groupBy(*_DOCUMENT_KEY).agg(collect_list(segment).alias("segments"))


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so task retries produce the same batches, as a segment's bucket depends on its batch."""
    return texts.sortWithinPartitions(*_DOCUMENT_KEY)


def _emit_anchors(batches: Batches, length: int, buckets: int) -> Batches:
    """Bucket each anchor's first segment in a batch by anchor, and spread the remaining segments by doc_id hash."""
    for batch in rebatch_by_text_size(batches, 8 * _CHUNK_BYTES):
        segments = compute_anchor_segments(batch["text"], length)
        rows = segments.pop("row")
        codes = factorize(segments["anchor"])
        doc_hashes = mix_hash(batch["doc_id"].to_numpy()).view(np.int64)[rows]
        segments["bucket"] = (
            np.where(first_occurrence_mask(codes), segments["anchor"], doc_hashes)
            % buckets
        )
        segments["shared"] = segments["periodic"] | (np.bincount(codes)[codes] > 1)
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | segments
        )


def _filter_shared_anchors(_: int, batches: Batches) -> Iterator[Columns]:
    shared_anchors = np.empty(0, np.int64)
    pending_batches = []
    for batch in batches:
        shared_segments = batch.filter(batch["shared"])
        shared_anchors = pc.unique(
            np.concatenate([shared_anchors, shared_segments["anchor"]])
        ).to_numpy()
        pending_batches.append(batch.filter(pc.invert(batch["shared"])))
        yield shared_segments
    pending = pa.concat_batches(pending_batches)
    codes = factorize(np.concatenate([pending["anchor"], shared_anchors]))
    yield pending.filter(np.bincount(codes)[codes[: len(pending)]] > 1)


def _emit_segments(batches: Batches, length: int, buckets: int) -> Batches:
    """Yield segments with their bytes, bucketed by anchor. Known duplicates are emitted without bytes."""
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        data, offsets = to_utf8_buffers(batch["text"])
        rows = np.arange(len(batch)).repeat(batch["segments"].value_lengths())
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        for name in _DOCUMENT_KEY:
            segments = segments.append_column(name, batch[name].take(rows))
        positions = offsets[rows] + segments["start"]
        for chunk in slice_by_weight(
            segments["windows"].to_numpy() + length, 2 * _CHUNK_BYTES
        ):
            yield from _route_segments(
                _with_bytes(segments[chunk], data, positions[chunk], length),
                length,
                buckets,
            )


def _route_segments(segments: pa.RecordBatch, length: int, buckets: int) -> Batches:
    distinct, duplicates = _split_duplicates(segments)
    yield _routed(distinct.filter(pc.invert(distinct["crowded"])), duplicates, buckets)
    skewed = distinct.filter(distinct["crowded"])
    for chunk in slice_by_weight(skewed["windows"].to_numpy(), _CHUNK_BYTES // length):
        yield _routed(
            *_split_duplicates(_explode_windows(skewed[chunk], length)), buckets
        )


def _with_bytes(
    segments: pa.RecordBatch, data: np.ndarray, positions: np.ndarray, length: int
) -> pa.RecordBatch:
    sizes = segments["windows"].to_numpy() + (length - 1)
    return segments.append_column(
        "bytes",
        binary_array(data[concat_ranges(positions, sizes)], lengths_to_offsets(sizes)),
    )


def _explode_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return one segment per window, using the hash of the full window as its anchor."""
    data, offsets = to_utf8_buffers(segments["bytes"])
    segment_ids, window_offsets = _window_indices(segments)
    positions = offsets[segment_ids] + window_offsets
    windows = {name: segments[name].take(segment_ids) for name in _DOCUMENT_KEY} | {
        "start": (segments["start"].to_numpy()[segment_ids] + window_offsets).astype(
            np.int32
        ),
        "windows": np.ones(len(segment_ids), np.int32),
        "anchor": hash_slices(data, positions, np.full(len(segment_ids), length)).view(
            np.int64
        ),
        "periodic": np.zeros(len(segment_ids), bool),
    }
    return _with_bytes(pa.record_batch(windows), data, positions, length)


def _window_indices(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's segment index and its offset within that segment."""
    counts = segments["windows"].to_numpy()
    return np.arange(len(segments)).repeat(counts), concat_ranges(0, counts)


def _split_duplicates(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into first occurrences, in corpus order, and duplicates found at other positions."""
    position_keys = [segments[name].to_numpy() for name in _POSITION_KEY]
    order = np.lexsort(position_keys[::-1])
    codes = factorize(factorize(segments["bytes"])[order])
    is_first = first_occurrence_mask(codes)
    position_ids = np.cumsum(changes(*(column[order] for column in position_keys)))
    is_duplicate = position_ids != position_ids[is_first][codes]
    return segments.take(order[is_first]), segments.select(_SEGMENT_COLUMNS).take(
        order[is_duplicate]
    )


def _routed(
    distinct: pa.RecordBatch, duplicates: pa.RecordBatch, buckets: int
) -> pa.RecordBatch:
    """Bucket distinct segments by anchor, and duplicates by document so that adjacent ones can be merged."""
    bucket_ids = pa.array(
        np.concatenate(
            [
                distinct["anchor"],
                mix_hash(duplicates["doc_id"].to_numpy()).view(np.int64),
            ]
        )
        % buckets
    )
    without_bytes = duplicates.append_column(
        "bytes", pa.nulls(len(duplicates), pa.large_binary())
    )
    return pa.concat_batches(
        [distinct.select(without_bytes.schema.names), without_bytes]
    ).append_column("bucket", bucket_ids)


def _find_repeats(_: int, batches: Batches, length: int) -> Iterator[Columns]:
    seen = []
    for batch in batches:
        distinct, duplicates = _split_duplicates(
            pa.concat_batches([*seen, batch.filter(batch["bytes"].is_valid())])
        )
        seen = [distinct]
        all_duplicates = pa.concat_batches(
            [
                duplicates,
                batch.select(_SEGMENT_COLUMNS).filter(batch["bytes"].is_null()),
            ]
        )
        yield _byte_ranges(
            *(all_duplicates[name].to_numpy() for name in (*_POSITION_KEY, "windows")),
            length,
        )

    anchors = distinct["anchor"].to_numpy()
    order = np.argsort(anchors, kind="stable")
    starts, sizes = find_runs(changes(anchors[order]))
    is_candidate = (sizes > 1) | distinct["periodic"].to_numpy(zero_copy_only=False)[
        order[starts]
    ]
    order = order[is_candidate.repeat(sizes)]
    offsets = lengths_to_offsets(sizes[is_candidate])
    for chunk in slice_by_weight(
        sums(distinct["windows"].to_numpy()[order], offsets), _WINDOWS_PER_SORT
    ):
        yield _find_duplicate_windows(
            distinct.take(order[offsets[chunk.start] : offsets[chunk.stop]]), length
        )


def _find_duplicate_windows(segments: pa.RecordBatch, length: int) -> Columns:
    """Return the byte ranges of windows that match an earlier one. Segments must be sorted by anchor, then position."""
    data, offsets = to_utf8_buffers(segments["bytes"])
    segment_ids, window_offsets = _window_indices(segments)
    order, is_first = sort_suffixes(
        data,
        offsets[segment_ids] + window_offsets,
        segments["anchor"].to_numpy()[segment_ids],
        length,
    )
    earliest = np.empty_like(order)
    earliest[order] = order[is_first][np.cumsum(is_first) - 1]
    doc_ids, variants, starts = (
        segments[name].to_numpy()[segment_ids] for name in _POSITION_KEY
    )
    position_keys = doc_ids, variants, starts + window_offsets
    duplicates = np.flatnonzero(
        np.any([column != column[earliest] for column in position_keys], axis=0)
    )
    run_starts, run_lengths = find_runs(
        changes(segment_ids[duplicates], duplicates - np.arange(len(duplicates)))
    )
    return _byte_ranges(
        *(column[duplicates[run_starts]] for column in position_keys),
        run_lengths,
        length,
    )


def _byte_ranges(
    doc_ids: np.ndarray,
    variants: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    length: int,
) -> Columns:
    """Convert runs of windows to byte ranges, merging consecutive runs."""
    order = np.lexsort([starts, variants, doc_ids])
    doc_ids = doc_ids[order]
    variants = variants[order]
    starts = starts[order]
    n_windows = n_windows[order]
    run_starts, run_lengths = find_runs(
        changes(doc_ids, variants, starts - lengths_to_offsets(n_windows)[:-1])
    )
    ends = (starts + n_windows)[run_starts + run_lengths - 1] + (length - 1)
    return {
        "doc_id": doc_ids[run_starts],
        "variant": variants[run_starts],
        "start": starts[run_starts],
        "end": ends,
    }


def _remove_spans(batch: pa.RecordBatch, as_text: bool) -> Columns:
    data, offsets = to_utf8_buffers(batch["text"])
    rows = np.arange(len(batch)).repeat(batch["covered"].value_lengths().fill_null(0))
    starts, ends = (
        offsets[rows] + column.to_numpy()
        for column in batch["covered"].flatten().flatten()
    )
    order = np.argsort(starts)
    rows, starts, max_ends = (
        rows[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    run_starts, run_lengths = find_runs(changes(rows) | (starts > np.roll(max_ends, 1)))
    rows, starts, ends = (
        rows[run_starts],
        starts[run_starts],
        max_ends[run_starts + run_lengths - 1],
    )

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(interval_lengths)) % 2 == 0).repeat(interval_lengths)
    span_counts = np.bincount(rows, minlength=len(batch))
    n_removed = sums(ends - starts, lengths_to_offsets(span_counts))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    kept = binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed))
    if as_text:
        decoded = pa.array([text.decode(errors="ignore") for text in kept.to_pylist()])
        kept = pc.if_else(batch["text"].is_valid(), decoded, None)
    return {
        "spans": list_array(spans, span_counts),
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "kept": kept,
    }
