"""A persistent full-text index with change feed updates and BM25 ranking (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from tallyword.functions.text import count_terms, term_frequencies, terms
from tallyword.operators.joins import join_lookup, join_salted
from tallyword.operators.max_score import WeightedDocuments
from tallyword.operators.partitioning import run_concurrently, spread
from tallyword.operators.ranking import first_per_group
from tallyword.sources.keyed_log import KeyedLog
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize

# BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

_MAX_PUSHED_DOWN_TERMS = 1_000


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored as two tables in `folder`: document versions and term postings.

    A change record has `is_deleted` and the columns named by `key`, `version` (higher is newer) and `text`. Any other
    columns are stored as attributes that searches can filter on and return. Deleted documents are kept as tombstones,
    so that a late-arriving older change cannot restore them.

    Updates are append-only, and each new version records the one it `replaces`. Previous versions are looked up once
    per update, in the buckets of the changed keys. `compact` removes superseded versions; an update only runs it to
    finish an interrupted compaction. See KeyedLog for `bucket_bytes` and `patience`. Postings are committed last and
    reference the matching version of the documents table, so readers never see a partial update.
    """

    spark: SparkSession
    folder: str
    key: str
    version: str
    text: str
    bucket_bytes: int = KeyedLog.bucket_bytes
    patience: float = KeyedLog.patience

    def exists(self) -> bool:
        """Return whether the index has been created."""
        return self._table("postings").exists()

    def rebuild(self, changes: DataFrame) -> None:
        """Rebuild the entire index from the latest change for each document."""
        latest = spread(first_per_group(changes, [self.key], [desc(self.version)]))
        documents = self._table("documents").replace(
            self._measured(self._replacing_nothing(latest))
        )
        self._table("postings").replace(
            self._postings_of(documents), **self._companion()
        )

    def update(self, changes: DataFrame, load_id: str) -> None:
        """Apply a batch of changes, which may be late or duplicated. Only changed documents are indexed."""
        if self._is_half_compacted():
            self.compact()
        appended = self._table("documents").append(
            self._measured(self._log.newer(changes, self.version)), load_id
        )
        self._table("postings").append(
            self._postings_of(appended), load_id, **self._companion()
        )

    def compact_if_due(self) -> bool:
        """Compact if a previous compaction was interrupted or deferring would cost more. Return whether it ran.

        Compaction is skipped while an update is partially committed.
        """
        is_cost_effective = (
            self.exists() and self._is_whole() and self._log.compaction_is_due()
        )
        if is_due := is_cost_effective or self._is_half_compacted():
            self.compact()
        return is_due

    def compact(self) -> None:
        """Drop superseded versions and their postings, and cluster the remaining postings by term."""
        if not self._is_whole():
            raise RuntimeError(
                "an update was stopped halfway; repeat it before compacting"
            )
        documents, postings = self._snapshot()
        self._log.compact(self._replacing_nothing(documents))
        clustered_postings = postings.repartitionByRange(
            "term", self.key
        ).sortWithinPartitions("term")
        self._table("postings").rewrite(
            lambda _: clustered_postings, **self._companion()
        )

    def documents(self) -> DataFrame:
        """Return the live documents, each with its `length` in terms."""
        return _exclude_deleted(self._snapshot()[0])

    def postings(self, *attributes: str) -> DataFrame:
        """Return the live postings: term, key, version, term_count, length, documents_with_term and `attributes`."""
        return self._annotated(*self._snapshot(), attributes)

    def stored_versions(self) -> DataFrame:
        """Return key, version, is_deleted and `stored_postings` for every stored version, including superseded ones."""
        counts = (
            self._table("postings")
            .read()
            .groupBy(self._versioned)
            .agg(count("*").alias("stored_postings"))
        )
        versions = (
            self._table("documents").read().select(*self._versioned, "is_deleted")
        )
        return versions.join(counts, self._versioned, "full").fillna(
            {"stored_postings": 0}
        )

    def search(
        self, queries: DataFrame, where: Column | None = None, limit: int = 10
    ) -> DataFrame:
        """Return the top documents for each of `queries` (search_id, search_text), with hit_rank, score and attributes.

        `where` may compare attributes with additional columns of `queries`. It filters the hits without affecting the
        corpus statistics used for scoring. Scores are compared to six decimal places, and ties go to the lower key.

        Postings for each query term are read once, however many queries use it. A document is paired with a query
        only if its score upper bound could place it in the top results; see `max_score`.
        """
        documents, postings = self._snapshot()
        attributes = (
            _exclude_deleted(documents)
            .drop(*self._versioned, self.text, "length")
            .columns
        )
        columns = {
            "_search": monotonically_increasing_id(),
            "terms": array_distinct(terms("search_text")),
        }
        tokenized_queries, (doc_count, mean_length) = run_concurrently(
            self.spark,
            [
                lambda: materialize(
                    queries.withColumns(columns).drop("search_text"), "searches"
                ),
                _exclude_deleted(documents)
                .filter(col("length") > 0)
                .agg(count("*"), avg("length"))
                .first,
            ],
        )

        doc_freq = col("documents_with_term")
        term_freq = col("term_count")
        idf = log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        weight = (
            (K1 + 1)
            * term_freq
            / (term_freq + K1 * (1 - B + B * col("length") / mean_length))
        )
        matched_postings = _filter_postings_by_terms(
            tokenized_queries.select(explode("terms").alias("term")), postings
        )
        weights = map_from_entries(collect_list(struct("term", weight))).alias(
            "weights"
        )
        candidates = (
            matched_postings.groupBy(self._versioned)
            .agg(weights)
            .join(documents, self._versioned, "left")
        )
        doc_weights = materialize(
            candidates.select(self.key, *attributes, "weights"), "weights"
        )
        condition = lit(True) if where is None else where
        return WeightedDocuments(doc_weights, self.key, attributes, idf).best(
            tokenized_queries, condition, limit
        )

    @property
    def _versioned(self) -> list[str]:
        return [self.key, self.version]

    @property
    def _log(self) -> KeyedLog:
        return KeyedLog(
            self._table("documents"), self.key, self.bucket_bytes, self.patience
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def _is_whole(self) -> bool:
        return (
            self._table("documents").version().loads.keys()
            == self._table("postings").version().loads.keys()
        )

    def _is_half_compacted(self) -> bool:
        """Detect an interrupted compaction: with `replaces` cleared, an update would restore superseded postings."""
        if not (self.exists() and self._is_whole()):
            return False
        return (
            self._table("postings").version().notes["documents"]
            != self._table("documents").version().number
        )

    def _companion(self) -> dict[str, int]:
        return {"documents": self._table("documents").version().number}

    def _snapshot(self) -> list[DataFrame]:
        """Return the documents and postings as of the last complete commit, excluding superseded versions."""
        commit = self._table("postings").version()
        postings = self._table("postings").read(commit.number or None)
        documents = (
            self._table("documents").read(commit.notes["documents"]).drop("replaces")
        )
        replacements = self._log.recent(commit.notes["documents"]).dropna(
            subset=["replaces"]
        )
        superseded = replacements.select(self.key, col("replaces").alias(self.version))
        return [
            df.join(superseded, self._versioned, "left_anti").select(df.columns)
            for df in (documents, postings)
        ]

    def _replacing_nothing(self, documents: DataFrame) -> DataFrame:
        return documents.withColumn(
            "replaces", lit(None).cast(documents.schema[self.version].dataType)
        )

    def _measured(self, documents: DataFrame) -> DataFrame:
        return documents.withColumn("length", count_terms(self.text))

    def _postings_of(self, documents: DataFrame) -> DataFrame:
        """Build postings without a shuffle. Sorting by term lets a search skip most pages of each file."""
        postings = _exclude_deleted(documents).select(
            *self._versioned, "length", inline(term_frequencies(terms(self.text)))
        )
        return postings.select(
            "term", *self._versioned, "term_count", "length"
        ).sortWithinPartitions("term")

    def _annotated(
        self, documents: DataFrame, postings: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        doc_freqs = materialize(postings.groupBy("term").count(), "terms")
        # Use left joins so that Spark never broadcasts the postings, which compress very well.
        if attributes:
            postings = postings.join(
                documents.select(*self._versioned, *attributes), self._versioned, "left"
            )
        counts = doc_freqs.withColumnRenamed("count", "documents_with_term")
        return join_lookup(postings, counts, "term", "left", rows_per_key=doc_freqs)


def _exclude_deleted(documents: DataFrame) -> DataFrame:
    return documents.filter(~col("is_deleted")).drop("is_deleted")


def _filter_postings_by_terms(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Filter postings to the query terms, using predicate pushdown for small term sets and a join for large ones."""
    distinct_terms = query_terms.select("term").distinct()
    collected_terms = [
        row.term for row in distinct_terms.limit(_MAX_PUSHED_DOWN_TERMS + 1).collect()
    ]
    if len(collected_terms) <= _MAX_PUSHED_DOWN_TERMS:
        return postings.filter(col("term").isin(collected_terms))
    return join_salted(postings, distinct_terms, "term")
