"""Parse book files into pages and answer questions from them. Jobs with the same `out_dir` share stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tallyword.functions.parsing import decode_utf8
from tallyword.functions.vectors import EMBEDDING_COLUMN, describe_embedding
from tallyword.models.embedding import HASHING_EMBEDDER, Embedder
from tallyword.models.pages import PageExtractor, form_feed_pages
from tallyword.operators.approximate import approximate_nearest_neighbors
from tallyword.operators.book_corpus import BookCorpus
from tallyword.operators.completion import (
    STUB_COMPLETER,
    CallConfig,
    Completer,
    reply_cache_path,
)
from tallyword.operators.documents import describe_parsed, layout_blocks, parse_files
from tallyword.operators.long_summaries import summarize_in_rounds
from tallyword.operators.nearest import ExclusionKeys
from tallyword.operators.partitioning import spread
from tallyword.operators.retrieval import (
    Passages,
    PromptTemplate,
    answer_in_context,
    with_embedding,
)
from tallyword.plans.corpus import ANSWER_TEMPLATE
from tallyword.session import limit_arrow_batch_size
from tallyword.sources import storage
from tallyword.sources.files import (
    to_file_listing,
    read_files,
    staged_files,
    unpack_stage,
)
from tallyword.sources.inputs import input_path, read_input, read_lookup
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder

BOOKS = "books/"

PLAN_TEMPLATE = PromptTemplate(
    instruction=(
        "Coach the reader towards their goal, drawing only on the excerpts below. Write two labelled sections. "
        "SECTION 1, SCRIPT: a first-person script for them to say every day. "
        "SECTION 2, PLAN: a five-step plan that says what to do, when and why."
    ),
    question_heading="Goal:",
    context_heading="Excerpts:",
    closing="Remember to write just these two sections, and to fit both to the goal.",
)


def parse_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name_filter: str | None = None,
    extractor: PageExtractor = form_feed_pages,
) -> DataFrame:
    """Parse each book file into numbered pages, store the result, and return a summary of it."""
    files = read_files(spark, unpack_stage(spark, data_dir, BOOKS), name_filter)
    corpus = BookCorpus(spark, out_dir or new_folder(spark, "books"))
    return describe_parsed(
        corpus.parse_all(files, extractor, follows_input=not name_filter)
    )


def parse_text_layout(
    spark: SparkSession, data_dir: str, fallback_extractor: PageExtractor | None = None
) -> DataFrame:
    """Split book and invoice text files into pages and layout blocks: headings, tables, fields and paragraphs.

    Non-text files go to `fallback_extractor`, such as a PDF or OCR library. None is bundled, so by default each
    non-text file produces one row of type 'unreadable'.
    """

    def extract_pages(content: Column) -> Column:
        pages = form_feed_pages(content)
        return (
            coalesce(pages, fallback_extractor(when(pages.isNull(), content)))
            if fallback_extractor
            else pages
        )

    files = staged_files(spark, data_dir, BOOKS).unionByName(
        staged_files(spark, data_dir, "invoices/")
    )
    return layout_blocks(parse_files(spread(files), extract_pages))


def page_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the chunks table with one chunk per non-empty page of the parsed books.

    Uses the books that `parse_documents` wrote to `out_dir`, if any; otherwise parses all plain-text books.
    """
    corpus = BookCorpus(spark, out_dir or new_folder(spark, "books"))
    if corpus.parsed.exists():
        _sync_staged_books(corpus, data_dir)
    else:
        corpus.parse_all(
            to_file_listing(staged_files(spark, data_dir, BOOKS)),
            form_feed_pages,
            follows_input=True,
        )
    return corpus.chunk_all()


def sync_books(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    extractor: PageExtractor = form_feed_pages,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Incrementally sync the parsed books, chunks and embeddings in `out_dir` with the files in `folder`.

    Only new and changed files are processed, and all data for removed files is deleted. Returns the stored chunks,
    each with an embedding summary and the number of the run that parsed its file.
    """
    corpus = BookCorpus(spark, out_dir)
    corpus.sync(folder, extractor, embedder)
    chunks = corpus.chunks.read().select(
        "doc_path", "page_num", "chunk_text", *describe_embedding()
    )
    return chunks.join(
        corpus.parsed.read().select("doc_path", "parsed_in_run"), "doc_path"
    )


def rag_book_answer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    questions: DataFrame | None = None,
    hits: int = 3,
    template: PromptTemplate = ANSWER_TEMPLATE,
    embedder: Embedder = HASHING_EMBEDDER,
    model: str = "best-excerpt",
    completer: Completer = STUB_COMPLETER,
    min_recall: float | None = None,
) -> DataFrame:
    """Answer `questions` (question_id, question) from their nearest book pages. Defaults to the curated questions.

    If there are too many questions for exact search, set `min_recall` to use approximate search with that target.
    """
    if questions is None:
        questions = read_lookup(
            spark, data_dir, "question", question_id="code", question="name"
        )
    retrieved = book_library(spark, data_dir, out_dir, embedder).retrieve(
        questions, "question_id", hits, min_recall
    )
    return answer_in_context(
        retrieved, template, model, completer, reply_cache_path(out_dir)
    )


def rag_book_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hits: int = 5,
    template: PromptTemplate = PLAN_TEMPLATE,
    embedder: Embedder = HASHING_EMBEDDER,
    model: str = "best-excerpt",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Generate a daily script and a five-step plan for each personal goal from its nearest book pages."""
    goals = read_lookup(spark, data_dir, "goal", goal_id="code", question="name")
    retrieved = book_library(spark, data_dir, out_dir, embedder).retrieve(
        goals, "goal_id", hits
    )
    return answer_in_context(
        retrieved, template, model, completer, reply_cache_path(out_dir)
    )


def ticket_page_retrieval_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hits: int = 3,
    min_recall: float = 0.9,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Retrieve the approximate nearest book pages for each distinct support request, targeting `min_recall`.

    Writes the measured recall to the `request_page_recall` table. If `out_dir` is set, the page index is reused
    until the pages change.
    """
    folder = out_dir or new_folder(spark, "books")
    pages = book_library(spark, data_dir, folder, embedder)
    requests = (
        read_input(spark, data_dir, "support_tickets").select("request").distinct()
    )
    queries = with_embedding(requests, "request", embedder)
    corpus = pages.table.read().select(*pages.ids, EMBEDDING_COLUMN)
    index_dir = (
        out_dir
        and f"{out_dir}/page_cells/version-{pages.table.version().number}-hits-{hits}"
    )
    with limit_arrow_batch_size(spark):
        result = approximate_nearest_neighbors(
            queries, corpus, hits, embedder.width, min_recall, index_dir=index_dir
        )
    Table(spark, f"{folder}/request_page_recall").replace(result.report())
    return result.hits


def related_book_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hits: int = 3,
    min_recall: float = 0.9,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Link each book page to its approximate nearest neighbors in other books, targeting `min_recall`.

    Overwrites `related_pages` with the links and `related_page_recall` with the measured recall. Links are directed.
    """
    folder = out_dir or new_folder(spark, "books")
    pages_table = book_library(spark, data_dir, folder, embedder).table
    pages = pages_table.read().select("doc_path", "page_num", EMBEDDING_COLUMN)
    candidates = pages.toDF("related_path", "related_page", EMBEDDING_COLUMN)
    exclusion_keys = ExclusionKeys("doc_path", "related_path")
    index_dir = (
        out_dir
        and f"{out_dir}/related_page_cells/version-{pages_table.version().number}-hits-{hits}"
    )
    with limit_arrow_batch_size(spark):
        result = approximate_nearest_neighbors(
            pages,
            candidates,
            hits,
            embedder.width,
            min_recall,
            exclusion_keys,
            index_dir,
        )
    links = Table(spark, f"{folder}/related_pages").replace(result.hits)
    Table(spark, f"{folder}/related_page_recall").replace(result.report())
    return links


def book_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    context_length: int = 2_000,
    instruction: str | None = None,
    model: str = "key-sentences",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Summarize each book hierarchically, so books may exceed the model's `context_length` (in code points).

    Overwrites the `book_summaries` table. General-purpose models need an `instruction`, e.g. to use three sentences.
    Reruns with the same `out_dir` send only changed chunks to the model.
    """
    files = staged_files(spark, data_dir, BOOKS)
    texts = files.select(
        col("relative_path").alias("doc_path"),
        decode_utf8(col("content")).alias("text"),
    )
    non_empty = texts.filter(col("text") != "")
    cache_path = reply_cache_path(out_dir)
    summaries = summarize_in_rounds(
        non_empty,
        "doc_path",
        "text",
        context_length,
        completer,
        CallConfig(model),
        instruction,
        cache_path,
    )
    return Table(
        spark, f"{out_dir or new_folder(spark, 'books')}/book_summaries"
    ).replace(summaries)


def book_library(
    spark: SparkSession, data_dir: str, out_dir: str | None, embedder: Embedder
) -> Passages:
    """Return the embedded pages in `out_dir`, parsing, chunking and embedding books only as needed."""
    corpus = BookCorpus(spark, out_dir or new_folder(spark, "books"))
    if corpus.parsed.exists() or corpus.chunks.exists():
        _sync_staged_books(corpus, data_dir)
    else:
        corpus.parse_all(
            read_files(spark, unpack_stage(spark, data_dir, BOOKS)),
            form_feed_pages,
            follows_input=True,
        )
    corpus.catch_up(embedder)
    source = concat("doc_path", lit("#"), "page_num")
    passage = concat(lit("Page "), "page_num", lit(": "), "chunk_text")
    return Passages(
        corpus.chunks, embedder, ["doc_path", "page_num"], source, ";", passage
    )


def _sync_staged_books(corpus: BookCorpus, data_dir: str) -> None:
    """Sync changes from the staged books, if the stage exists and the corpus was built from it."""
    stage_exists = storage.exists(corpus.spark, input_path(data_dir, "stage_files"))
    if stage_exists and corpus.parsed.version().notes.get("follows_input"):
        files = to_file_listing(staged_files(corpus.spark, data_dir, BOOKS))
        corpus.follow(files, lambda _: files, form_feed_pages)
