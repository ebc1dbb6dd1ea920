"""Exact top-k search with fixed-point BM25, implemented as maximum inner product search.

A query is a vector of term weights, and a document is a vector of impacts (saturated, length-normalized term
frequencies). Impact vectors are range-partitioned into bands by L2 norm and searched in descending norm order, with
more bands in each step. After each step, every query's k-th best score is sent to all tasks as a pruning threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    spark_partition_id,
    translate,
    xxhash64,
)

from tallyword.llm.arrays import lengths_to_offsets
from tallyword.llm.norm_buckets import (
    TOLERANCE_FACTOR,
    NormBucket,
    SparseVectors,
    bucket_slices,
    find_candidate_queries,
)
from tallyword.llm.steps import Columns, map_batches, map_texts, stored
from tallyword.llm.texts import (
    Words,
    binary_array,
    disjoint_slices,
    list_array,
    to_utf8_buffers,
)
from tallyword.operators.joins import union_all
from tallyword.operators.ranking import top_per_group
from tallyword.sources.workspace import WorkingData

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte-level equivalent of _TERM: a translation table that lowercases term bytes and maps all others to a space.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_BYTES_PER_QUERY_TERM = 32
_STEP_GROWTH = 8
_HIT_SCHEMA = "query int, query_id bigint, doc_id bigint, score bigint"


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 50,
    saturation_tenths: int = 20,
    length_percent: int = 50,
    wave_bytes: int = 16 << 20,
    band_entries: int = 1 << 21,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return the top `k` documents for each of `queries` (query_id, text) as query_id, rank (1-based), doc_id, score.

    Texts are tokenized in full into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Let N be the number of documents with terms, L their total term count, and df a term's document frequency. The
    term's weight is floor(1000 ln((2N + 2) / (2 df + 1))). With term frequency tf in a document of n terms, its impact
    is 10^9 tf div (1000 tf + `saturation_tenths` m), where m is 100 - `length_percent` + `length_percent` n N div L.
    The score is the sum of weight times impact over the query's distinct terms. Only positive scores are returned.

    Ties are broken by ascending doc_id, nulls first. `documents` is not deduplicated, but rows of `queries` with the
    same query_id (including null) form one query. Null and empty texts have no terms, and the result is empty if
    either input is. A worker needs memory of roughly ten times the size of a text. Other columns are ignored.

    Queries are sent to all tasks in waves of about `wave_bytes`, and each wave scans the texts once. Only the counts
    of that wave's terms are materialized and shuffled, with about `band_entries` entries per task.
    """
    if k < 1 or saturation_tenths < 0 or not 0 <= length_percent <= 100:
        raise ValueError(
            "k must be positive, the saturation not negative, and the length percentage from 0 to 100"
        )
    tokens = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(_TERM), 0
    )
    query_terms = queries.select(
        col("query_id").cast("bigint"), explode(tokens).alias("term")
    )
    query_terms = stored(query_terms.distinct(), "query-terms")
    query_bytes = (
        query_terms.agg(F.sum(octet_length("term") + _BYTES_PER_QUERY_TERM)).first()[0]
        or 1
    )
    num_waves = math.ceil(query_bytes / wave_bytes)

    def search_wave(wave: int) -> DataFrame:
        wave_terms = query_terms.filter(
            pmod(xxhash64("query_id"), lit(num_waves)) == wave
        ).toArrow()
        ids = wave_terms["query_id"].combine_chunks().dictionary_encode("encode")
        terms = (
            wave_terms["term"]
            .cast(pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        with WorkingData() as working:
            count_terms = partial(_count_terms, terms.dictionary)
            counts = map_texts(
                documents, count_terms, "n bigint, terms array<int>, counts array<int>"
            )
            counts = stored(counts.filter("n > 0"), "term-counts")
            num_docs, total_terms = (
                total or 1 for total in counts.agg(count("*"), F.sum("n")).first()
            )
            doc_freqs = _holders(counts, len(terms.dictionary))
            weights = np.array(
                [
                    int(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
                    for df in doc_freqs
                ],
                np.int64,
            )
            vectors = _query_vectors(
                ids.indices.to_numpy(),
                terms.indices.to_numpy(),
                weights,
                len(ids.dictionary),
            )

            impacts = _impact_vectors(
                counts, num_docs, total_terms, saturation_tenths, length_percent
            )
            bands = max(1, math.ceil(sum(doc_freqs) / band_entries))
            search = partial(
                _search_band, ids.dictionary, vectors, len(weights), k, bucket_rows
            )
            return working.keep(
                _search_in_steps(
                    _partition_into_bands(impacts, bands), bands, vectors, search, k
                )
            )

    return union_all(map(search_wave, range(num_waves))).select(
        "query_id", "rank", "doc_id", "score"
    )


def _count_terms(vocabulary: pa.Array, batch: pa.RecordBatch) -> Columns:
    """Return each text's total term count, the `vocabulary` terms it contains, and their frequencies."""
    data, offsets = to_utf8_buffers(batch["text"])
    words = Words(
        binary_array(
            np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8), offsets
        )
    )
    term_ids = (
        pc.index_in(disjoint_slices(words.data, words.starts, words.ends), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    pairs, counts = np.unique(
        (words.rows() << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    sizes = np.bincount(pairs >> 32, minlength=len(batch))
    terms, counts = (
        list_array(values.astype(np.int32), sizes) for values in (pairs, counts)
    )
    return {"n": words.counts, "terms": terms, "counts": counts}


def _holders(counts: DataFrame, vocab_size: int) -> list[int]:
    doc_freqs = dict(
        counts.select(explode("terms").alias("term")).groupBy("term").count().collect()
    )
    return [doc_freqs.get(term, 0) for term in range(vocab_size)]


def _query_vectors(
    queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, num_queries: int
) -> SparseVectors:
    """Build a sparse vector per query from (query, term) pairs, with entries sorted by descending weight."""
    order = np.lexsort((-weights[terms], queries))
    order = order[weights[terms[order]] > 0]
    offsets = lengths_to_offsets(np.bincount(queries[order], minlength=num_queries))
    return SparseVectors(offsets, terms[order].astype(np.int64), weights[terms[order]])


def _impact_vectors(
    counts: DataFrame, num_docs: int, total_terms: int, saturation: int, percent: int
) -> DataFrame:
    # Use a decimal because the product can overflow 64 bits for a long text in a large corpus.
    length_factor = expr(
        f"{100 - percent} + CAST(n AS DECIMAL(19)) * {percent * num_docs}BD DIV {total_terms}"
    )
    impacts = expr(
        f"transform(counts, tf -> int(1000000000L * tf DIV (1000L * tf + {saturation} * m)))"
    )
    norm = expr(
        "sqrt(aggregate(impacts, 0D, (total, impact) -> total + double(impact) * impact))"
    )
    matched_docs = counts.filter(size("terms") > 0).withColumn("m", length_factor)
    vectors = matched_docs.select(
        col("doc_id").cast("bigint"), "terms", impacts.alias("impacts")
    )
    return vectors.withColumn("length", norm)


def _partition_into_bands(vectors: DataFrame, bands: int) -> DataFrame:
    """Range-partition by descending norm and materialize. Ties split by source partition to limit duplicate skew."""
    banded = vectors.withColumn("origin", spark_partition_id()).repartitionByRange(
        bands, desc("length"), "origin"
    )
    ordered = banded.drop("origin").sortWithinPartitions(desc("length"))
    return stored(ordered.withColumn("band", spark_partition_id()), "impact-vectors")


def _search_in_steps(
    vectors: DataFrame, bands: int, queries: SparseVectors, search: partial, k: int
) -> DataFrame:
    """Search the bands in growing steps, pruning at scan time any vector whose norm is too small for every query."""
    thresholds, top_hits, next_band = np.ones(len(queries), np.int64), [], 0
    while next_band < bands:
        min_norm = (thresholds / queries.lengths.clip(min=1)).min(
            initial=np.inf
        ) / TOLERANCE_FACTOR
        in_step = col("band").between(next_band, max(1, next_band * _STEP_GROWTH) - 1)
        hits = map_batches(
            vectors.filter(in_step & (col("length") >= min_norm)),
            partial(search, thresholds),
            _HIT_SCHEMA,
        )
        merged = union_all(
            [hits, *(previous_hits.drop("rank") for previous_hits in top_hits)]
        )
        top_hits = [
            stored(
                top_per_group(merged, ["query"], [desc("score"), "doc_id"], k, "rank"),
                "hits",
            )
        ]
        next_band = max(1, next_band * _STEP_GROWTH)
        if next_band < bands:
            kth_hits = (
                top_hits[0].filter(col("rank") == k).select("query", "score").toArrow()
            )
            thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    return top_hits[0]


def _search_band(
    query_ids: pa.Array,
    queries: SparseVectors,
    width: int,
    k: int,
    bucket_rows: int,
    thresholds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    top_k = _TopKCollector(thresholds, k)
    for batch in batches:
        terms, impacts = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "impacts")
        )
        vectors = SparseVectors(
            lengths_to_offsets(batch["terms"].value_lengths().to_numpy()),
            terms,
            impacts,
        )
        for rows in bucket_slices(vectors, bucket_rows):
            candidates = find_candidate_queries(
                queries, top_k.thresholds, vectors.lengths[rows].max()
            )
            if len(candidates):
                bucket = NormBucket(vectors.take(rows), width)
                for query_idx, doc_idx, scores in bucket.matches(
                    queries.take(candidates), top_k.thresholds[candidates]
                ):
                    top_k.add(
                        candidates[query_idx],
                        batch["doc_id"][rows].take(doc_idx),
                        scores,
                    )
    if hits := top_k.best():
        yield {
            "query_id": query_ids.take(hits["query"]),
            **dict(zip(hits.column_names, hits.columns)),
        }


class _TopKCollector:
    """Tracks each query's top `k` hits within a task and the minimum score a new hit must reach."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.thresholds, self._k = thresholds.copy(), k
        self._held = []
        self._ranked = 0
        self._unranked = 0

    def add(self, queries: np.ndarray, doc_ids: pa.Array, scores: np.ndarray) -> None:
        self._held.append(
            pa.record_batch({"query": queries, "doc_id": doc_ids, "score": scores})
        )
        self._unranked += len(queries) + 1
        if 4 * self._unranked > self._ranked:
            self.best()

    def best(self) -> pa.RecordBatch | None:
        if not self._held:
            return None
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        hits = pa.concat_batches(self._held).sort_by(
            sort_keys, null_placement="at_start"
        )
        queries = hits["query"].to_numpy()
        scores = hits["score"].to_numpy()
        ranks = np.arange(1, len(hits) + 1) - np.searchsorted(queries, queries)
        self.thresholds[queries[ranks == self._k]] = scores[ranks == self._k]
        hits = hits.filter(ranks <= self._k)
        self._held, self._ranked, self._unranked = [hits], len(hits), 0
        return hits
