"""Incrementally sync a folder of books into tables of parsed documents, page chunks and their embeddings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyword.models.embedding import Embedder
from tallyword.models.pages import PageExtractor
from tallyword.operators.documents import chunk_pages, parse_files
from tallyword.operators.retrieval import add_embeddings, with_embedding
from tallyword.session import limit_arrow_batch_size
from tallyword.sources.files import list_files, read_files
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize

# Change detection columns: a file is considered unchanged if all of these match.
_FILE_COLUMNS = ["doc_path", "file_size", "last_modified"]


@dataclass(frozen=True)
class BookCorpus:
    """Manages the `documents_parsed` and `book_chunks` tables in `folder`.

    Runs are numbered, and each document records the run that parsed it. The chunks table stores the last change it
    processed as a watermark, so if a run stops between updating the two tables, the next run completes the work.
    """

    spark: SparkSession
    folder: str

    @property
    def parsed(self) -> Table:
        """One row per file: doc_path, file_size, last_modified, parsed and parsed_in_run."""
        return Table(self.spark, f"{self.folder}/documents_parsed")

    @property
    def chunks(self) -> Table:
        """One row per non-empty page: doc_path, page_num, chunk_text and, once it is added, embedding."""
        return Table(self.spark, f"{self.folder}/book_chunks")

    def sync(self, root: str, extractor: PageExtractor, embedder: Embedder) -> None:
        """Sync the tables with `root`, processing only new and changed files. The result matches a full rebuild."""
        spark = self.spark
        if self.parsed.exists():
            self.follow(
                list_files(spark, root),
                lambda since: read_files(spark, root, since=since),
                extractor,
            )
        else:
            self.parse_all(read_files(spark, root), extractor)
        self.catch_up(embedder)

    def parse_all(
        self, files: DataFrame, extractor: PageExtractor, **metadata
    ) -> DataFrame:
        """Parse all `files`, overwrite the parsed documents table and return its rows."""
        run = _get_version_note(self.parsed, "run") + 1
        return self.parsed.replace(
            _parse_documents(files, extractor, run),
            run=run,
            last_change=run,
            **metadata,
        )

    def follow(
        self,
        listing: DataFrame,
        read_since: Callable[[datetime], DataFrame],
        extractor: PageExtractor,
    ) -> None:
        """Incrementally update the parsed documents to match a file listing.

        `read_since` must return all files modified at or after the given time, and may include older ones.
        """
        listed = listing.withColumnRenamed("relative_path", "doc_path").select(
            *_FILE_COLUMNS, lit(True).alias("is_listed")
        )
        joined_df = listed.join(
            self.parsed.read().select(*_FILE_COLUMNS, "parsed_in_run"),
            _FILE_COLUMNS,
            "full",
        )
        changes = materialize(
            joined_df.filter("is_listed IS NULL OR parsed_in_run IS NULL"),
            "changed-files",
        )
        min_mtime, stale_count = changes.selectExpr(
            "min(if(is_listed, last_modified, NULL))", "count(parsed_in_run)"
        ).first()

        run = _get_version_note(self.parsed, "run") + 1
        new_df = None
        if min_mtime:
            changed_paths = changes.filter("is_listed").select(
                col("doc_path").alias("relative_path")
            )
            new_df = _parse_documents(
                read_since(min_mtime).join(changed_paths, "relative_path", "semi"),
                extractor,
                run,
            )
        last_change = (
            run
            if min_mtime or stale_count
            else _get_version_note(self.parsed, "last_change")
        )
        _apply_changes(
            self.parsed,
            new_df,
            changes if stale_count else None,
            run=run,
            last_change=last_change,
        )

    def chunk_all(self) -> DataFrame:
        """Rebuild the chunks table from the parsed documents, without embeddings, and return its rows."""
        return self.chunks.replace(
            chunk_pages(self.parsed.read()),
            last_change=_get_version_note(self.parsed, "last_change"),
        )

    def catch_up(self, embedder: Embedder) -> None:
        """Chunk and embed the documents parsed since the chunks were last updated, and delete stale chunks."""
        if not self.chunks.exists():
            self.chunk_all()
        add_embeddings(self.chunks, "chunk_text", embedder)
        watermark, last_change = (
            _get_version_note(table, "last_change")
            for table in (self.chunks, self.parsed)
        )
        if watermark == last_change:
            return
        unchanged, changed = (
            self.parsed.read().filter(f"parsed_in_run {op} {watermark}")
            for op in ("<=", ">")
        )
        chunked_paths = self.chunks.read().select("doc_path").distinct()
        stale_df = materialize(
            chunked_paths.join(unchanged, "doc_path", "anti"), "outdated-books"
        )
        new_df = (
            None
            if changed.isEmpty()
            else with_embedding(chunk_pages(changed), "chunk_text", embedder)
        )
        with limit_arrow_batch_size(self.spark):
            _apply_changes(
                self.chunks,
                new_df,
                None if stale_df.isEmpty() else stale_df,
                last_change=last_change,
            )


def _get_version_note(table: Table, name: str) -> int:
    return table.version().notes.get(name, 0)


def _parse_documents(files: DataFrame, extractor: PageExtractor, run: int) -> DataFrame:
    return parse_files(files, extractor, keep=_FILE_COLUMNS[1:]).withColumn(
        "parsed_in_run", lit(run)
    )


def _apply_changes(
    table: Table, new_df: DataFrame | None, stale_df: DataFrame | None, **metadata
) -> None:
    """Delete the paths in `stale_df` and insert `new_df` in one commit, rewriting only the affected data files."""
    if stale_df:
        inserts_df = (
            materialize(new_df, "new-rows") if new_df else table.read().limit(0)
        )
        table.upsert(inserts_df, stale_df.select("doc_path"), **metadata)
    elif new_df:
        table.append(new_df, **metadata)
    else:
        table.note(**metadata)
