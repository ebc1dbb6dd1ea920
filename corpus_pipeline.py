"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the remaining documents and the input table directory. All but the last return only
the columns of `documents`. Each stage's output is written to the shared checkpoint directory and read back, so losing
an executor recomputes at most part of one stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when, xxhash64

from tallyword.llm.jobs import read_quality_labels
from tallyword.llm.language_id import UNDETERMINED, train_language_identifier
from tallyword.llm.near_duplicates import near_duplicate_groups
from tallyword.llm.packing import pack_sequences
from tallyword.llm.quality_classifier import classify_quality
from tallyword.llm.repeated_rows import deduplicate_by_id
from tallyword.llm.repeated_spans import remove_repeated_spans
from tallyword.llm.steps import stored
from tallyword.session import start_session
from tallyword.sources.inputs import read_input
from tallyword.sources.workspace import WorkingData

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages, and fill in null `lang` values.

    Documents whose text is null or has no letters are dropped. If no document has a language label, there is no
    training data and all other documents are kept. Rows are classified independently, regardless of id.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*COLUMNS)
    predictions = identifier.predict(docs, keep=COLUMNS)
    confident_docs = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return confident_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than high quality, or that contain no words.

    Rows with the same id and text are kept or dropped together, even when the id is null.
    """
    predictions = classify_quality(
        docs, read_quality_labels(spark, sf_dir), host="source", path="lang"
    )
    rejected = predictions.filter("NOT kept").select(
        col("doc_id").alias("rejected_id"), "text_hash"
    )
    is_rejected = col("doc_id").eqNullSafe(col("rejected_id")) & (
        xxhash64("text") == col("text_hash")
    )
    return docs.select(*COLUMNS).join(
        stored(rejected.distinct(), "rejected"), is_rejected, "anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus all ungrouped documents.

    Near duplicates share 80% of their five-word shingles. Ids are unique after this stage: rows are deduplicated by
    id, keeping the first in text order, and rows with a null id are dropped.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, threshold=0.8, width=5)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    unique_docs = deduplicate_by_id(docs.select(*COLUMNS).filter("doc_id IS NOT NULL"))
    return unique_docs.join(stored(duplicate_ids, "duplicates"), "doc_id", "anti")


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more, and recompute `n_chars`.

    A multi-byte character split by a span boundary is removed entirely. A document is dropped only if it had text and
    all of it was removed. Null texts, short texts and rows with a null id are unchanged.
    """
    cleaned = remove_repeated_spans(
        docs, keep=("doc_id", "lang", "source", "n_chars"), as_text=True
    )
    unchanged = col("n_removed") == 0
    n_chars = when(unchanged, col("n_chars")).otherwise(length("kept"))
    result = cleaned.filter(unchanged | (col("kept") != "")).withColumns(
        {"text": col("kept"), "n_chars": n_chars}
    )
    return result.select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Return the segments with their token ids and a checksum of the ids."""
    return pack_sequences(docs).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Once a stage's output is written, its intermediate data and the previous stage's output are deleted. The checkpoint
    directory therefore holds at most two stage outputs at a time, and only the packed segments at the end.
    """
    docs = read_input(spark, sf_dir, "documents")
    with WorkingData() as working_data:
        for name, stage in PIPELINE_STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
            working_data.discard(sparing=docs)
        return working_data.keep(docs)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    with WorkingData():
        run(start_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
