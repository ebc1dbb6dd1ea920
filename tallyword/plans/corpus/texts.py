"""Batch inference jobs over document tables: completion, summarization, embedding and retrieval."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyword.functions.text import count_terms
from tallyword.functions.vectors import l2_normalize
from tallyword.models.embedding import HASHING_EMBEDDER, Embedder
from tallyword.models.summary import Summarizer, key_sentences
from tallyword.operators.cells import centre_table, seed_centres, refine_cells
from tallyword.operators.completion import (
    STUB_COMPLETER,
    CallConfig,
    Completer,
    build_chat_messages,
    reply_cache_path,
)
from tallyword.operators.json_profile import profile_keys
from tallyword.operators.nearest import nearest, nearest_in_index
from tallyword.operators.partitioning import run_concurrently, spread
from tallyword.operators.retrieval import (
    Passages,
    PromptTemplate,
    add_embeddings,
    answer_in_context,
    append_embedded,
    with_embedding,
)
from tallyword.plans.corpus import ANSWER_TEMPLATE
from tallyword.sources.deliveries import sync_table
from tallyword.sources.inputs import read_input
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder


def bulk_complete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instruction: str = "Summarize: ",
    model: str = "last-words",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Generate a completion for `instruction` plus each document's full text, with one request per distinct prompt.

    Responses are cached incrementally. A rerun with the same `out_dir` sends only uncached prompts.
    """
    documents = read_input(spark, data_dir, "documents")
    prompt = build_chat_messages(concat(lit(instruction), "text"))
    completions = completer.complete(
        documents, prompt, CallConfig(model), store=reply_cache_path(out_dir)
    )
    return completions.select("doc_id", "completion.response")


def summarize_documents(
    spark: SparkSession, data_dir: str, summarizer: Summarizer = key_sentences
) -> DataFrame:
    """Summarize each document, of any length, in at most three sentences and report its total sentence count."""
    documents = spread(read_input(spark, data_dir, "documents"))
    return documents.withColumn("result", summarizer(col("text"))).select(
        "doc_id", "result.*"
    )


def embed_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Write the documents to a table, then add a column of L2-normalized embeddings.

    A rerun with the same `out_dir` embeds only new or changed documents.
    """
    table = Table(spark, f"{out_dir or new_folder(spark, 'corpus')}/documents")
    if table.exists():
        _refresh_embeddings(
            table, read_input(spark, data_dir, "documents"), embedder, unit_length=True
        )
    else:
        table.replace(read_input(spark, data_dir, "documents"))
        add_embeddings(table, "text", embedder, unit_length=True)
    return table.read().select(
        "doc_id", count_terms("text").alias("token_count"), "embedding"
    )


def rag_text_answer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 3,
    template: PromptTemplate = ANSWER_TEMPLATE,
    embedder: Embedder = HASHING_EMBEDDER,
    model: str = "best-excerpt",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Answer each `benchmark` question from its `k` nearest documents. Documents are embedded once per `out_dir`."""
    table = Table(spark, f"{out_dir or new_folder(spark, 'corpus')}/documents")
    if table.exists():
        _refresh_embeddings(table, read_input(spark, data_dir, "documents"), embedder)
    else:
        append_embedded(
            table, read_input(spark, data_dir, "documents"), "text", embedder
        )
    passage = concat(lit("Law "), "doc_id", lit(" - "), "source", lit(": "), "text")
    passages = Passages(
        table, embedder, ["doc_id"], col("doc_id").cast("string"), ",", passage
    )
    questions = read_input(spark, data_dir, "benchmark").withColumnRenamed(
        "text", "question"
    )
    retrieved = passages.retrieve(questions, "item_id", k).withColumnRenamed(
        "sources", "hit_ids"
    )
    return answer_in_context(
        retrieved, template, model, completer, reply_cache_path(out_dir)
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, questions: DataFrame, width: int, k: int = 5
) -> DataFrame:
    """Return the exact top `k` embeddings by cosine similarity for each row of `questions` (an ID and `embedding`)."""
    return nearest(questions, read_input(spark, data_dir, "embeddings"), k, width)


def vector_index_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_cells: int = 16,
    width: int = 64,
) -> DataFrame:
    """Build an IVF index by clustering the embeddings into cells, so that a search can prune most of them.

    Writes the `centres` and `vectors` tables. `vectors` is sorted by cell to enable file skipping on cell filters.
    """
    out_dir = out_dir or new_folder(spark, "vector-index")
    vectors = read_input(spark, data_dir, "embeddings")
    assigned_vectors, centroids = refine_cells(
        vectors, seed_centres(vectors, width, num_cells)
    )
    sorted_vectors = assigned_vectors.hint("rebalance", "cell").sortWithinPartitions(
        "cell"
    )
    _, stored_vectors = run_concurrently(
        spark,
        [
            partial(
                Table(spark, f"{out_dir}/centres").replace,
                centre_table(spark, centroids),
            ),
            partial(Table(spark, f"{out_dir}/vectors").replace, sorted_vectors),
        ],
    )
    return stored_vectors.select("vec_id", "cell", "similarity")


def search_vector_index(
    spark: SparkSession, index_dir: str, questions: DataFrame, k: int, probes: int
) -> DataFrame:
    """Return `k` approximate nearest neighbors per question from `probes` cells of a `vector_index_cells` index."""
    centroids = [
        centroid
        for _, centroid in sorted(Table(spark, f"{index_dir}/centres").read().collect())
    ]
    vectors = Table(spark, f"{index_dir}/vectors").read().drop("similarity")
    return nearest_in_index(
        questions, vectors, l2_normalize(np.array(centroids)), k, probes
    )


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level JSON property keys of each event type, along with their values parsed as integers."""
    events = read_input(spark, data_dir, "events")
    return profile_keys(events, "props", by=["event_type"]).withColumnRenamed(
        "row_count", "event_count"
    )


def _refresh_embeddings(
    table: Table, documents: DataFrame, embedder: Embedder, unit_length: bool = False
) -> None:
    """Sync the stored documents and their embeddings with the input."""
    add_embeddings(table, "text", embedder, unit_length)
    normalize = table.version().notes["unit_length"]
    sync_table(
        table,
        documents,
        "doc_id",
        lambda new_rows: with_embedding(new_rows, "text", embedder, normalize),
    )
