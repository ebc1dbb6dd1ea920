"""Retrieval-augmented generation (RAG) over stored passages: embed, retrieve, build a prompt and complete it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tallyword.functions.vectors import EMBEDDING_COLUMN
from tallyword.models.embedding import Embedder, embedding_udf
from tallyword.operators.approximate import approximate_nearest_neighbors
from tallyword.operators.completion import CallConfig, Completer, build_chat_messages
from tallyword.operators.joins import join_salted
from tallyword.operators.nearest import nearest
from tallyword.operators.partitioning import spread
from tallyword.session import limit_arrow_batch_size
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize


def with_embedding(
    rows: DataFrame, text: str, embedder: Embedder, unit_length: bool = False
) -> DataFrame:
    """Add an `embedding` column computed from the `text` column."""
    return spread(rows).withColumn(
        EMBEDDING_COLUMN, embedding_udf(embedder, unit_length)(text)
    )


def add_embeddings(
    table: Table, text: str, embedder: Embedder, unit_length: bool = False
) -> None:
    """Populate a table's `embedding` column and record the model, unless compatible embeddings already exist."""
    target_metadata = {"embedder": embedder.name, "unit_length": unit_length}
    current_metadata = table.version().notes
    if current_metadata.get("embedder") != embedder.name or (
        unit_length and not current_metadata.get("unit_length")
    ):
        with limit_arrow_batch_size(table.spark):
            table.rewrite(
                lambda rows: with_embedding(rows, text, embedder, unit_length),
                **target_metadata,
            )


def append_embedded(
    table: Table,
    rows: DataFrame,
    text: str,
    embedder: Embedder,
    load_id: str | None = None,
) -> None:
    """Embed `rows` and append them to a table, which must be new or embedded with the same model."""
    if table.exists():
        _require_same_embedder(table, embedder)
    with limit_arrow_batch_size(table.spark):
        table.append(
            with_embedding(rows, text, embedder),
            load_id,
            embedder=embedder.name,
            unit_length=False,
        )


@dataclass(frozen=True)
class PromptTemplate:
    """The static text around a prompt's question and context, in order of appearance."""

    instruction: str
    question_heading: str
    context_heading: str
    closing: str

    def fill(self, question: Column, context: Column) -> Column:
        """Render the prompt, treating a null question as an empty string."""
        return concat(
            lit(f"{self.instruction}\n\n{self.question_heading}\n"),
            coalesce(question, lit("")),
            lit(f"\n\n{self.context_heading}\n"),
            context,
            lit(f"\n\n{self.closing}"),
        )


@dataclass(frozen=True)
class Passages:
    """A table of embedded passages used as a retrieval corpus.

    `ids` identify a row and break ties. `source` formats a hit's citation, and `source_separator` joins the citations.
    `passage` formats a hit for the prompt; a hit with a null passage is cited but omitted from the context.
    """

    table: Table
    embedder: Embedder
    ids: Sequence[str]
    source: Column
    source_separator: str
    passage: Column

    def retrieve(
        self, questions: DataFrame, key: str, hits: int, min_recall: float | None = None
    ) -> DataFrame:
        """Add the nearest neighbors' `sources` and `context` to `questions` (`key`, question), or '' if there are none.

        The search is exact unless `min_recall` is set, which enables approximate search with that recall target.
        """
        _require_same_embedder(self.table, self.embedder)
        corpus = self.table.read()
        queries = questions.select(
            key, embedding_udf(self.embedder)("question").alias(EMBEDDING_COLUMN)
        )
        args = (
            queries,
            corpus.select(*self.ids, EMBEDDING_COLUMN),
            hits,
            self.embedder.width,
        )
        # Materialized hits have a known size, which lets Spark fetch their texts without shuffling the corpus.
        with limit_arrow_batch_size(self.table.spark):
            neighbors = (
                approximate_nearest_neighbors(*args, min_recall).hits
                if min_recall
                else materialize(nearest(*args), "hits")
            )
        texts = corpus.select(
            *self.ids, self.source.alias("source"), self.passage.alias("passage")
        )
        ranked_hits = sort_array(collect_list(struct("hit_rank", "source", "passage")))
        contexts = (
            join_salted(neighbors, texts, self.ids)
            .groupBy(key)
            .agg(
                array_join(ranked_hits["source"], self.source_separator).alias(
                    "sources"
                ),
                array_join(ranked_hits["passage"], "\n\n").alias("context"),
            )
        )
        return questions.join(contexts, key, "left").fillna("", ["sources", "context"])


def answer_in_context(
    retrieved: DataFrame,
    template: PromptTemplate,
    model: str,
    completer: Completer,
    store: str | None = None,
) -> DataFrame:
    """Replace each question in the output of `Passages.retrieve` with its prompt and the model's answer."""
    prompt = template.fill(col("question"), col("context"))
    prompts = materialize(retrieved, "contexts").withColumn("prompt", prompt)
    completions = completer.complete(
        prompts, build_chat_messages("prompt"), CallConfig(model), store=store
    )
    return completions.withColumn("answer", col("completion.response")).drop(
        "question", "completion"
    )


def _require_same_embedder(table: Table, embedder: Embedder) -> None:
    """Raise on an embedder mismatch. Vectors from different models are not comparable, even with equal dimensions."""
    if (stored_embedder := table.version().notes.get("embedder")) != embedder.name:
        raise ValueError(
            f"{table.path} was embedded by {stored_embedder}, not {embedder.name}"
        )
