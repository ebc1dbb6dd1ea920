"""N-gram counting for training an unpruned Kneser-Ney model.

The texts are scanned twice: once for the vocabulary and once for the highest-order n-grams. Lower orders use
continuation counts, the number of distinct left extensions in the next higher order. Each task pre-aggregates its
counts before the shuffle, and the followers of a frequent context are split across shards to limit skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, inline, lit, pmod

from tallyword.llm.arrays import changes, lengths_to_offsets, find_runs, sums
from tallyword.llm.blocks import Batches, from_blocks, shuffle_records, serialize_blocks
from tallyword.llm.hash_arrays import ShardedCountTable
from tallyword.llm.ngram_model import (
    NgramLevel,
    NgramModel,
    Vocabulary,
    extract_ngrams,
    token_hashes,
)
from tallyword.llm.steps import (
    Columns,
    map_batches,
    map_groups,
    ensure_parallelism,
    stored,
)
from tallyword.llm.texts import rebatch_by_text_size
from tallyword.sources import storage
from tallyword.sources.workspace import working_folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = 0.5, 1.0, 1.5

_FOLLOWER_COLUMNS = "total", "once", "twice", "more"
_REPORT_SCHEMA = """histogram array<bigint>, block binary,
    split_contexts array<struct<key: bigint, total: bigint, once: bigint, twice: bigint, more: bigint>>"""
_TEXT_CHUNK_BYTES = 4 << 20


def train_ngram_model(
    documents: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    shard_entries: int = 1 << 20,
) -> NgramModel:
    """Train a model on all n-grams up to `order` in the `text` column.

    Nulls are treated as empty texts, and duplicate rows are counted each time. Files are written to `model_dir`, which
    must not exist yet and must be accessible to all executors; it defaults to a working folder. `shard_entries` is the
    approximate maximum number of n-grams per shard and does not affect scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    folder = model_dir or working_folder(spark, "ngram-model")
    if storage.exists(spark, folder):
        raise FileExistsError(folder)

    def create_table(name: str, n_entries: int, width: int) -> ShardedCountTable:
        storage.make_folder(spark, f"{folder}/{name}")
        parallelism = min(
            spark.sparkContext.defaultParallelism, 16 * n_entries // shard_entries
        )
        n_shards = max(1, parallelism, math.ceil(n_entries / shard_entries))
        return ShardedCountTable(
            storage.qualify_path(spark, f"{folder}/{name}"), n_shards, width
        )

    source = ensure_parallelism(documents.select("text"))
    vocabulary = _count_vocabulary(
        source, create_table, hot_count=max(1, shard_entries // 8)
    )
    levels, n_entries, total_ngrams = [], vocabulary.total, 0
    for length in range(order, 0, -1):
        counter = _NgramCounter(
            vocabulary,
            length,
            create_table(f"{length}-grams", n_entries, 1 + len(_FOLLOWER_COLUMNS)),
        )
        mapper = counter.from_texts if length == order else counter.from_suffixes
        reports = stored(
            shuffle_records(
                source, mapper, counter.table.shards, counter.store, _REPORT_SCHEMA
            ),
            "ngram-counts",
        )
        *histogram, n_splits = _collect_totals(
            reports, [*(f"histogram[{i}]" for i in range(5)), "size(split_contexts)"]
        )
        split_contexts = create_table(
            f"{length}-gram-contexts", n_splits, len(_FOLLOWER_COLUMNS)
        )
        partial_sums = reports.select(inline("split_contexts"))
        _store_rows(
            partial_sums.groupBy("key").sum(*_FOLLOWER_COLUMNS),
            split_contexts,
            lambda _, columns: columns,
        )
        levels.insert(
            0, NgramLevel(counter.table, split_contexts, estimate_discounts(histogram))
        )
        source, n_entries = reports.select("block").dropna(), sum(histogram)
        total_ngrams += n_entries
    return NgramModel(vocabulary, tuple(levels), total_ngrams)


def estimate_discounts(histogram: Sequence[int]) -> tuple[float, float, float]:
    """Estimate the three Kneser-Ney discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(histogram[:4]):
        return FALLBACK_DISCOUNTS
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = tuple(
        count - (count + 1) * ratio * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_vocabulary(
    texts: DataFrame,
    create_table: Callable[[str, int, int], ShardedCountTable],
    hot_count: int,
) -> Vocabulary:
    def count_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _TEXT_CHUNK_BYTES):
            keys, counts = pc.value_counts(
                token_hashes(batch["text"])[0].view(np.int64)
            ).flatten()
            yield {"key": keys, "n": counts}

    partial_counts = map_batches(texts, count_tokens, "key bigint, n bigint")
    word_counts = stored(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "vocabulary"
    )
    vocab_size, total_tokens = _collect_totals(word_counts, ["1", "n"])
    table = create_table("vocabulary", vocab_size, 2)
    max_shard_size = (
        word_counts.groupBy(pmod("key", lit(table.shards)))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    id_bits = (max_shard_size * table.shards).bit_length()

    def assign_token_ids(shard: int, columns: list[np.ndarray]) -> list[np.ndarray]:
        [counts] = columns
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        split_bits = np.ceil(np.log2(counts / hot_count)).clip(min=0).astype(np.int64)
        return [split_bits << id_bits | (ranks * table.shards + shard + 1), counts]

    _store_rows(word_counts, table, assign_token_ids)
    return Vocabulary(table, vocab_size, total_tokens, id_bits)


def _collect_totals(df: DataFrame, expressions: Sequence[str]) -> list[int]:
    return list(
        df.agg(*(F.sum(greatest(F.expr(expr), lit(0))) for expr in expressions))
        .fillna(0)
        .first()
    )


def _store_rows(
    df: DataFrame,
    table: ShardedCountTable,
    value_fn: Callable[[int, list[np.ndarray]], list[np.ndarray]],
) -> None:
    """Write (key, *counts) rows to `table`. `value_fn` maps a shard id and its counts to the columns to store."""

    def write_shard(batch: pa.RecordBatch) -> Columns:
        shards, keys, *columns = (column.to_numpy() for column in batch.columns)
        sort_idx = np.argsort(keys.view(np.uint64))
        table.write(
            shards[0],
            keys.view(np.uint64)[sort_idx],
            value_fn(shards[0], [column[sort_idx] for column in columns]),
        )
        return {"shard": shards[:1]}

    sharded = df.toDF("key", *(f"value{i}" for i in range(len(df.columns) - 1)))
    sharded = sharded.select(pmod("key", lit(table.shards)).alias("shard"), "*")
    map_groups(sharded, ["shard"], write_shard, "shard bigint").write.format(
        "noop"
    ).mode("append").save()


@dataclass(frozen=True)
class _NgramCounter:
    """Counts the n-grams of one order. Records have one column per token position, followed by the count."""

    vocabulary: Vocabulary
    order: int
    table: ShardedCountTable

    def from_texts(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _TEXT_CHUNK_BYTES):
            hashes, lengths = token_hashes(batch["text"])
            ngrams = extract_ngrams(
                self.vocabulary.table.get(hashes)[:, 0], lengths, self.order
            )
            yield self._routed(self._records(ngrams, np.ones(len(hashes), np.int64)))

    def from_suffixes(self, batches: Batches) -> Batches:
        return map(self._routed, from_blocks(batches))

    def store(self, shard: int, batches: Batches) -> Iterator[Columns]:
        """Write a shard, then yield its count histogram, split-context partial sums and lower-order suffix counts."""
        aggregated = []
        for batch in batches:
            aggregated = [
                self._summed(
                    pa.concat_batches([*aggregated, batch.drop_columns("bucket")])
                )
            ]
        *ngrams, counts = _to_numpy_columns(aggregated[0])
        contexts, keys = self.vocabulary.keys(ngrams)
        starts, sizes = find_runs(changes(keys >> self.vocabulary.id_bits))
        context_stats = [
            sums(values, lengths_to_offsets(sizes))
            for values in (counts, counts == 1, counts == 2, counts > 2)
        ]
        self.table.write(
            shard, keys, [counts, *(column.repeat(sizes) for column in context_stats)]
        )

        is_split = (
            self.vocabulary.splits(
                [column[starts] for column in ngrams], self.table.shards
            )
            > 1
        )
        split_stats = [
            column[is_split]
            for column in (contexts[starts].view(np.int64), *context_stats)
        ]
        yield {
            "histogram": [np.bincount(counts.clip(max=5), minlength=6)[1:]],
            "block": [None],
            "split_contexts": [list(zip(*(column.tolist() for column in split_stats)))],
        }
        if self.order > 1:
            blocks = serialize_blocks(self._suffixes(ngrams, counts))
            yield {
                "histogram": [None] * len(blocks),
                "block": blocks,
                "split_contexts": [None] * len(blocks),
            }

    def _suffixes(self, ngrams: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        """Compute continuation counts. A suffix that starts a text has no left extensions and keeps its raw count."""
        eos_token = self.vocabulary.table.get(token_hashes(pa.array([""]))[0])[0, 0]
        is_text_start = (ngrams[1] == eos_token) & (self.order > 2)
        return self._summed(
            self._records(ngrams[1:], np.where(is_text_start, counts, 1))
        )

    def _records(
        self, ngrams: Sequence[np.ndarray], counts: np.ndarray
    ) -> pa.RecordBatch:
        dtype = np.int32 if self.vocabulary.id_bits < 26 else np.int64
        tokens = {
            f"token{i}": column.astype(dtype, copy=False)
            for i, column in enumerate(ngrams)
        }
        return pa.record_batch({**tokens, "count": counts})

    def _summed(self, records: pa.RecordBatch) -> pa.RecordBatch:
        """Sum the counts of each distinct n-gram and sort the result by key."""
        *ngrams, counts = _to_numpy_columns(records)
        contexts, keys = self.vocabulary.keys(ngrams)
        sort_idx = np.argsort(keys)
        starts = np.flatnonzero(changes(keys[sort_idx], contexts[sort_idx]))
        return self._records(
            [column[sort_idx[starts]] for column in ngrams],
            np.add.reduceat(counts[sort_idx], starts),
        )

    def _routed(self, records: pa.RecordBatch) -> pa.RecordBatch:
        records = self._summed(records)
        ngrams = _to_numpy_columns(records)[:-1]
        shards = self.vocabulary.shards(
            ngrams, self.vocabulary.keys(ngrams)[0], self.table.shards
        )
        return records.append_column("bucket", pa.array(shards, pa.int32()))


def _to_numpy_columns(records: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in records.columns]
