"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is built by `ngram_counting` and stored in sorted hash arrays that workers memory-map. It holds exact counts;
probabilities are computed on demand. If every worker can map the whole model, scoring needs no shuffle. Otherwise,
n-grams are shuffled by shard, so each task maps only its assigned shards.

A text is tokenized into its words, with A-Z lowercased, plus one end-of-sequence (EOS) token. EOS tokens also left-pad
the context of the first words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyword.llm.arrays import (
    factorize,
    first_occurrence_mask,
    hash_columns,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from tallyword.llm.blocks import Batches, from_blocks, shuffle_records, serialize_blocks
from tallyword.llm.hash_arrays import ShardedCountTable
from tallyword.llm.steps import Columns, map_texts, stored
from tallyword.llm.texts import Words, rebatch_by_text_size
from tallyword.operators.joins import join_lookup

_END_HASH = 0
_TEXT_CHUNK_BYTES = 2 << 20
_UNIGRAM_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double"
_TEXT_KEY = ["_text_hash", "_text_check"]
# Number of salt values used to spread the lookups of a frequent n-gram across tasks.
_LANES = 32


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text, both including EOS."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def extract_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array per n-gram position."""
    positions = concat_ranges(0, lengths)
    eos_token = tokens[-1]
    return [
        np.where(positions >= lag, np.roll(tokens, lag), eos_token)
        for lag in reversed(range(order))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary of `size` distinct tokens and `total` occurrences. `table` maps a hash to (token, count).

    The low `id_bits` of a token hold its id. Ids start at 1 and are small for frequent words; unknown words are 0. The
    high bits hold log2 of the number of shards that the followers of a context containing this word may be split over.
    """

    table: ShardedCountTable
    size: int
    total: int
    id_bits: int

    def keys(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's context hash and a sort key that groups n-grams by context."""
        contexts = hash_columns(ngrams[:-1], len(ngrams[-1]))
        return contexts, contexts << self.id_bits | self._ids(ngrams[-1]).astype(
            np.uint64
        )

    def splits(self, ngrams: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
        """Return how many shards each context spans, using its rarest word as an upper bound on its frequency."""
        if len(ngrams) == 1:
            return np.full(len(ngrams[0]), n_shards)
        return np.minimum(
            1 << (np.min(ngrams[:-1], axis=0).astype(np.int64) >> self.id_bits),
            n_shards,
        )

    def shards(
        self, ngrams: Sequence[np.ndarray], contexts: np.ndarray, n_shards: int
    ) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return (
            (mix_hash(contexts) >> 2).view(np.int64)
            + self._ids(ngrams[-1]) % self.splits(ngrams, n_shards)
        ) % n_shards

    def _ids(self, tokens: np.ndarray) -> np.ndarray:
        return tokens.astype(np.int64, copy=False) & ((1 << self.id_bits) - 1)


@dataclass(frozen=True)
class NgramLevel:
    """Counts and discounts for the n-grams of one order.

    Each row of `grams` holds the n-gram's count, then its context's total and numbers of followers seen once, twice and
    more often. For a context split across shards, these four statistics are in `split_contexts`.
    """

    grams: ShardedCountTable
    split_contexts: ShardedCountTable
    discounts: tuple[float, float, float]

    def interpolate(
        self,
        ngrams: Sequence[np.ndarray],
        lower_probs: np.ndarray,
        vocabulary: Vocabulary,
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolated with that of the next lower order."""
        contexts, keys = vocabulary.keys(ngrams)
        key_diffs, rows = self.grams.closest(
            vocabulary.shards(ngrams, contexts, self.grams.shards), keys
        )
        counts = rows[:, 0] * (key_diffs == 0)
        context_stats = rows[:, 1:]
        is_split = vocabulary.splits(ngrams, self.grams.shards) > 1
        context_stats[is_split] = self.split_contexts.get(contexts[is_split])
        totals = context_stats[:, 0] * (
            is_split | (key_diffs >> vocabulary.id_bits == 0)
        )

        discounted = counts - np.array([0, *self.discounts]).take(counts, mode="clip")
        backoff_mass = sum(
            discount * context_stats[:, count]
            for count, discount in enumerate(self.discounts, start=1)
        )
        return np.where(
            totals > 0,
            (discounted + backoff_mass * lower_probs) / np.maximum(totals, 1),
            lower_probs,
        )


@dataclass(frozen=True)
class NgramModel:
    """A model with `ngrams` entries and levels from unigrams up. Tables are referenced by path, so it is picklable."""

    vocabulary: Vocabulary
    levels: tuple[NgramLevel, ...]
    ngrams: int

    def score(
        self,
        documents: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        max_mapped: int = 2 << 30,
    ) -> DataFrame:
        """Score the full text of each row and return the metrics along with the `keep` columns.

        The metrics are n_tokens, n_known (tokens seen in training), score (log10 probability), perplexity and
        base_score (an add-one unigram baseline). All out-of-vocabulary words map to one extra unknown token. A null or
        blank text is a single EOS token. Rows are scored independently, so duplicates and null ids have no effect. If
        the model was trained on no data, every token is unknown and both scores are 0.

        Every worker memory-maps a model of up to `max_mapped` n-grams, at ten bytes each. For larger models, only the
        vocabulary and unigrams are mapped by every worker. The scores are the same either way.
        """
        if self.ngrams <= max_mapped or len(self.levels) == 1:
            schema = f"{_UNIGRAM_SCORE_SCHEMA}, score double"
            scored = map_texts(
                documents, self._score_in_place, schema, keep, _TEXT_CHUNK_BYTES
            )
        else:
            scored = self._score_by_shard(documents, keep)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _unigrams(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], np.ndarray, Columns]:
        """Return the n-gram ending at each token, each token's unigram probability, and per-text unigram metrics."""
        hashes, lengths = token_hashes(texts)
        codes = factorize(hashes)
        offsets = lengths_to_offsets(lengths)
        tokens, counts = np.ascontiguousarray(
            self.vocabulary.table.get(hashes[first_occurrence_mask(codes)]).T
        )
        add_one_log_probs = np.log10(
            (counts + 1) / (self.vocabulary.total + self.vocabulary.size + 1)
        )
        uniform_probs = np.full(len(tokens), 1 / (self.vocabulary.size + 1))
        metrics = {
            "n_tokens": lengths,
            "n_known": sums((counts > 0)[codes], offsets),
            "base_score": sums(add_one_log_probs[codes], offsets),
        }
        unigram_probs = self.levels[0].interpolate(
            [tokens], uniform_probs, self.vocabulary
        )
        return (
            extract_ngrams(tokens[codes], lengths, len(self.levels)),
            unigram_probs[codes],
            metrics,
        )

    def _score_in_place(self, batch: pa.RecordBatch) -> Columns:
        ngrams, probs, metrics = self._unigrams(batch["text"])
        for order, level in enumerate(self.levels[1:], start=2):
            probs = level.interpolate(ngrams[-order:], probs, self.vocabulary)
        return {
            **metrics,
            "score": sums(np.log10(probs), lengths_to_offsets(metrics["n_tokens"])),
        }

    def _score_by_shard(self, documents: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score deduplicated texts by shuffling tokens and their running probabilities to each order's shards."""
        key_columns = [
            hash_fn("text").alias(name)
            for hash_fn, name in zip((xxhash64, F.hash), _TEXT_KEY)
        ]
        df = documents.select(*key_columns, "text").dropDuplicates(_TEXT_KEY)
        mapper = self._depart
        for order, level in enumerate(self.levels[1:-1], start=2):
            reducer = partial(self._pass_on, order)
            df = shuffle_records(
                df, mapper, _LANES * level.grams.shards, reducer, "block binary"
            )
            mapper = from_blocks
        schema = f"{_TEXT_KEY[0]} bigint, {_TEXT_KEY[1]} int, score_sum double"
        partial_scores = shuffle_records(
            df, mapper, _LANES * self.levels[-1].grams.shards, self._add_up, schema
        )
        totals = stored(
            partial_scores.groupBy(_TEXT_KEY).agg(F.sum("score_sum").alias("score")),
            "scores",
        )
        metrics = map_texts(
            documents,
            lambda batch: self._unigrams(batch["text"])[-1],
            _UNIGRAM_SCORE_SCHEMA,
            [*keep, *key_columns],
        )
        return join_lookup(
            stored(metrics.drop("score"), "unigram-scores"), totals, _TEXT_KEY
        ).drop(*_TEXT_KEY)

    def _depart(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _TEXT_CHUNK_BYTES):
            ngrams, probs, metrics = self._unigrams(batch["text"])
            text_keys = batch.select(_TEXT_KEY).take(
                np.arange(len(batch)).repeat(metrics["n_tokens"])
            )
            yield self._routed(2, text_keys, ngrams, probs)

    def _pass_on(self, order: int, _: int, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "block": serialize_blocks(
                    self._routed(order + 1, batch, *self._visit(order, batch))
                )
            }

    def _add_up(self, _: int, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            scores = np.log10(self._visit(len(self.levels), batch)[-1])
            token_scores = pa.table(
                batch.select(_TEXT_KEY).append_column("score", pa.array(scores))
            )
            yield from token_scores.group_by(_TEXT_KEY, use_threads=False).aggregate(
                [("score", "sum")]
            ).to_batches()

    def _visit(
        self, order: int, records: pa.RecordBatch
    ) -> tuple[list[np.ndarray], np.ndarray]:
        ngrams = [records[f"token{i}"].to_numpy() for i in range(len(self.levels))]
        lower_probs = records["probability"].to_numpy()
        return ngrams, self.levels[order - 1].interpolate(
            ngrams[-order:], lower_probs, self.vocabulary
        )

    def _routed(
        self,
        order: int,
        text_keys: pa.RecordBatch,
        ngrams: list[np.ndarray],
        probs: np.ndarray,
    ) -> pa.RecordBatch:
        """Build shuffle records for the shards of `order`, salting n-grams repeated in the batch to limit skew."""
        n_shards = self.levels[order - 1].grams.shards
        contexts, keys = self.vocabulary.keys(ngrams[-order:])
        codes = factorize(keys)
        salts = (
            text_keys[_TEXT_KEY[0]].to_numpy()
            % _LANES
            * (np.bincount(codes)[codes] > 1)
        )
        buckets = salts * n_shards + self.vocabulary.shards(
            ngrams[-order:], contexts, n_shards
        )
        columns = {name: text_keys[name] for name in _TEXT_KEY} | {
            f"token{i}": tokens for i, tokens in enumerate(ngrams)
        }
        return pa.record_batch(columns | {"probability": probs, "bucket": buckets})
