"""The translator interface and a stub implementation that translates word for word from a glossary."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    md5,
    min_by,
    octet_length,
    size,
    struct,
    unhex,
)

from tallyword.functions.sql_expression import bind_once_sql
from tallyword.functions.text import words
from tallyword.operators.joins import join_lookup, join_salted
from tallyword.operators.partitioning import broadcast_threshold, fits_broadcast, spread
from tallyword.sources.workspace import materialize

ENGLISH = "en"

# Memory overhead per map entry, excluding its text: two offsets plus padding.
_ENTRY_BYTES = 24


def replace_words_sql(text: str, entries: str) -> str:
    """Build SQL that replaces each word of a text using the `entries` map, yielding struct(text, words_replaced)."""
    # No lambda here captures a variable of an outer lambda: Spark cannot pass such an expression to a Python UDF.
    tokens_sql = rf"""transform(regexp_extract_all({text}, r'\p{{L}}+|\P{{L}}+', 0),
        old -> named_struct('old', old, 'new', if(old = ' ', NULL, try_element_at({entries}, lower(old)))))"""
    result_sql = """named_struct(
        'text', array_join(transform(pieces, piece -> coalesce(piece.new, piece.old)), ''),
        'words_replaced', size(array_compact(pieces.new)))"""
    return f"""CASE WHEN cardinality({entries}) > 0 THEN {bind_once_sql("pieces", tokens_sql, result_sql)}
        WHEN {text} IS NOT NULL THEN named_struct('text', {text}, 'words_replaced', 0) END"""


class Translator(Protocol):
    """Adds the column `output`, a struct(text, words_replaced). A `source` of None means any language."""

    def __call__(
        self, rows: DataFrame, text: str, output: str, source: str | None, target: str
    ) -> DataFrame: ...


@dataclass(frozen=True)
class GlossaryTranslator:
    """Replaces words found in the glossary in a single pass, leaving all other text unchanged.

    `glossary` has the columns code, word, english and language. Duplicate entries for a word resolve to the lowest
    code. The glossary may be any size: each distinct text is joined to it to build a map of only the words it contains.
    """

    glossary: DataFrame

    def __call__(
        self, rows: DataFrame, text: str, output: str, source: str | None, target: str
    ) -> DataFrame:
        hashed_df = rows.withColumn("_digest", unhex(md5(text)))
        distinct_texts = spread(
            hashed_df.select("_digest", text).dropDuplicates(["_digest"])
        )
        text_words = distinct_texts.select(
            "_digest", explode(array_distinct(words(text))).alias("word")
        )
        entries = map_from_entries(collect_list(struct("word", "replacement"))).alias(
            "_entries"
        )
        text_entries = (
            join_lookup(text_words, self.dictionary(source, target), "word")
            .groupBy("_digest")
            .agg(entries)
        )
        joined_df = _with_glossary_entries(
            hashed_df, materialize(text_entries, "glossary-entries")
        )
        translated = expr(replace_words_sql(f"`{text}`", "_entries"))
        return joined_df.withColumn(output, translated).drop("_digest", "_entries")

    def directions(self) -> DataFrame:
        """Return all mappings to and from English in one table: source ('' for any), target, word and replacement."""
        stacked = self.glossary.dropna(subset=["word", "english"]).selectExpr(
            "code",
            f"""stack(3, '', '{ENGLISH}', word, english, language, '{ENGLISH}', word, english,
                '{ENGLISH}', language, english, word) AS (source, target, word, replacement)""",
        )
        return stacked.groupBy("source", "target", "word").agg(
            min_by("replacement", "code").alias("replacement")
        )

    def dictionary(self, source: str | None, target: str) -> DataFrame:
        """Return one row per `word` with its `replacement`. Non-English pairs use English as the pivot language."""
        if target == ENGLISH:
            return self._entries(source, "word", "english")
        from_english = self._entries(target, "english", "word")
        if source == ENGLISH:
            return from_english
        to_english = self._entries(source, "word", "english").withColumnRenamed(
            "replacement", "english"
        )
        via_english = to_english.join(
            from_english.withColumnRenamed("word", "english"), "english"
        ).drop("english")
        return (
            via_english
            if source
            else via_english.unionByName(
                from_english.join(to_english, "word", "left_anti")
            )
        )

    def _entries(
        self, language: str | None, word_col: str, replacement_col: str
    ) -> DataFrame:
        entries = self.glossary.dropna(subset=[word_col, replacement_col])
        if language:
            entries = entries.filter(col("language") == language)
        return (
            entries.groupBy(word_col)
            .agg(min_by(replacement_col, "code"))
            .toDF("word", "replacement")
        )


def _with_glossary_entries(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join each text to its replacement map, using a salted sort-merge join if the maps are too big to broadcast.

    The maps repeat the same few words and compress well, so their size on disk greatly understates the broadcast size.
    """
    map_bytes = F.sum(
        octet_length(col("_entries").cast("string")) + _ENTRY_BYTES * size("_entries")
    )
    if fits_broadcast(entries) and (
        entries.agg(map_bytes).first()[0] or 0
    ) <= broadcast_threshold(texts.sparkSession):
        return join_lookup(texts, entries, "_digest", "left")
    return join_salted(texts, entries.hint("merge"), "_digest", "left")
