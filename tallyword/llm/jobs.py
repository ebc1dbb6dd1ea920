"""Jobs that run the corpus operators on a directory of tables. Each reports one row per document, piece or hit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
)

from tallyword.llm.hamming_search import find_nearest_codes, sign_code
from tallyword.llm.hilbert_sharding import shard_by_hilbert_curve
from tallyword.llm.language_id import train_language_identifier
from tallyword.llm.lexical_search import search_documents
from tallyword.llm.merge_dropout import encode_pieces
from tallyword.llm.merkle_manifest import Manifest
from tallyword.llm.near_duplicates import near_duplicate_groups
from tallyword.llm.ngram_counting import train_ngram_model
from tallyword.llm.packing import pack_sequences
from tallyword.llm.quality_classifier import classify_quality
from tallyword.llm.quality_rules import reject_outliers
from tallyword.llm.repeated_spans import remove_repeated_spans
from tallyword.llm.steps import stored
from tallyword.llm.token_store import TokenStore
from tallyword.sources.inputs import input_path, read_input


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels (0 or 1), which cover a subset of the documents."""
    return spark.read.parquet(input_path(data_dir, "labels")).select(
        "doc_id", "quality"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site.

    The documents have no URL, so source is used as the host and language as the path.
    """
    documents = read_input(spark, data_dir, "documents")
    return classify_quality(
        documents, read_quality_labels(spark, data_dir), host="source", path="lang"
    ).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all text covered by a previously seen 100-byte span, and summarize what remains of each document."""
    return remove_repeated_spans(
        read_input(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every 20th embedding, find the `k` nearest among all embeddings by Hamming distance between sign codes."""
    embeddings = read_input(spark, data_dir, "embeddings")
    dimensions = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code("embedding", dimensions).alias("code")
    )
    return find_nearest_codes(codes, codes.filter("id % 20 = 0"), k).withColumnRenamed(
        "id", "vec_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 3/4 of the documents, then predict the language of all documents."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = train_language_identifier(documents.filter(~held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85% of their five-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        read_input(spark, data_dir, "documents"), threshold=0.85, width=5
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 6/7 of the documents, then score all documents."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_ngram_model(documents.filter(~held_out), order=3)
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and report the position of each piece."""
    return piece_manifest(
        pack_sequences(read_input(spark, data_dir, "documents"), capacity=2048)
    )


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Build a manifest of packed pieces, replacing their token ids with a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def sampled_pieces(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Tokenize each document with 10% BPE dropout, and check that it decodes back to the original text."""
    encoded = encode_pieces(
        read_input(spark, data_dir, "documents"), dropout=0.1, seed=seed
    )
    return encoded.select(
        "doc_id", array_size("ids").cast("bigint").alias("n_tokens"), "ids", "lossless"
    )


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive or outliers for their language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flagged = reject_outliers(read_input(spark, data_dir, "documents"))
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def hilbert_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by row count and clustered by language, source and size.

    The `law` column records the balancing guarantee. Adding a shard moves every boundary, so grown_shard is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content).cast("bigint") + 1).alias("size")
    checksum = crc32(content).alias("text_crc32")
    metadata = read_input(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", size, checksum
    )
    return shard_by_hilbert_curve(
        stored(metadata, "document-sizes"), ["lang", "source", "size"], n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Find the top `k` documents for each benchmark item by lexical search, to detect possible contamination."""
    items = read_input(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return search_documents(
        read_input(spark, data_dir, "documents"), items, k
    ).withColumnRenamed("query_id", "item_id")


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree over all documents, and report each inclusion proof, verified against the root hash."""
    documents = read_input(spark, data_dir, "documents")
    return audit_report(Manifest.build(documents).audit(documents))


def audit_report(audit_results: DataFrame) -> DataFrame:
    """Return the audit results with each proof replaced by its SHA-256 digest."""
    proof_digest = sha2(array_join("siblings", ""), 256).alias("proof_sha256")
    return audit_results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to compressed files, then read them back and summarize each document."""
    store = TokenStore.write(read_input(spark, data_dir, "documents"), out_dir)
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False if doc_id is null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(2)
