"""Hierarchical summarization of texts that exceed a model's context window, without truncation.

Each round packs a text's sentences into chunks that fit the context and summarizes them in parallel. The summaries are
concatenated in order to form the next round's input. A text is finished after the first round with a single chunk.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyword.functions.text import has_letter
from tallyword.operators.completion import (
    CallConfig,
    Completer,
    CompletionError,
    build_chat_messages,
)
from tallyword.operators.joins import union_all
from tallyword.operators.partitioning import spread
from tallyword.sources.workspace import WorkingData, materialize

_WHITE_SPACE = " \t\n\x0b\f\r"
_SENTENCE_BREAK = r"[\n\f]|(?<=[.!?]) "
_MAX_SENTENCE_LENGTH = 300
# Long sentences are split so that a full chunk holds at least this many, twice the target length of a summary.
_SENTENCES_PER_CHUNK = 6


def summarize_in_rounds(
    df: DataFrame,
    key: str,
    text_col: str,
    context_size: int,
    completer: Completer,
    call_config: CallConfig,
    instruction: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Summarize each row, returning its unique `key`, sentence_count, rounds, chunk_count and a single-line summary.

    A sentence contains a letter and ends at a line feed, a form feed, or a space after '.', '!' or '?'. Long sentences
    are split. Each request holds the `instruction` and a chunk with one sentence per line, at most `context_size` code
    points in total. Duplicate chunks are sent once, and a `store` caches responses across runs. A text that is null or
    has no sentences yields '' and zero counts. Raises CompletionError if the summaries do not shorten a text.
    """
    chunk_size = context_size - len(instruction or "")
    max_length = min(_MAX_SENTENCE_LENGTH, chunk_size // _SENTENCES_PER_CHUNK - 1)
    if max_length < 1:
        raise ValueError(f"a context of {context_size} leaves no room for text")
    segments = split(coalesce(text_col, lit("")), _SENTENCE_BREAK)
    sentences = _split_long_sentences(
        transform(
            F.filter(segments, has_letter),
            lambda segment: btrim(segment, lit(_WHITE_SPACE)),
        ),
        max_length,
    )
    texts = spread(df.select(key, text_col)).select(
        key, explode(array(sentences)).alias("sentences")
    )
    initial_counts = (
        size("sentences").alias("sentence_count"),
        lit(0).alias("rounds"),
        lit(0).alias("chunk_count"),
    )
    pending_text = when(size("sentences") > 0, array_join("sentences", "\n")).alias(
        "unread"
    )
    states = [
        _materialize_with_length(
            texts.select(key, *initial_counts, lit("").alias("summary"), pending_text)
        )
    ]

    for round_num in count(1):
        pending = states[-1].filter(isnotnull("unread"))
        if pending.isEmpty():
            return union_all(states).filter(isnull("unread")).drop("unread", "length")
        with WorkingData() as working_data:
            # Greedily pack whole lines into each chunk, counting one extra character per line for the newline.
            chunk_texts = regexp_extract_all(
                "unread", lit(rf"(?s)(.{{1,{chunk_size - 1}}})(?:\n|\z)"), 1
            )
            chunks = pending.select(
                key, "sentence_count", "chunk_count", "length", posexplode(chunk_texts)
            )
            completions = completer.complete(
                materialize(chunks, "chunks"),
                build_chat_messages("col", instruction),
                call_config,
                store=store,
            )
            state = working_data.keep(
                _materialize_with_length(
                    _merge_chunk_summaries(completions, key, round_num, max_length)
                )
            )
        if (
            stalled_row := state.filter(col("length") >= col("length_before"))
            .select(key)
            .first()
        ):
            raise CompletionError(
                f"the summaries of {stalled_row[key]!r} are no shorter than what they summarize"
            )
        states.append(state.drop("length_before"))


def _materialize_with_length(texts: DataFrame) -> DataFrame:
    """Materialize `texts` with a length column, which Spark might otherwise recompute for every chunk."""
    return materialize(texts.withColumn("length", length("unread")), "summaries")


def _split_long_sentences(sentences: Column, max_length: int) -> Column:
    def split_sentence(sentence: Column) -> Column:
        segments = regexp_extract_all(sentence, lit(f"(?s).{{1,{max_length}}}"), 0)
        return when(length(sentence).between(1, max_length), array(sentence)).otherwise(
            segments
        )

    return flatten(transform(sentences, split_sentence))


def _merge_chunk_summaries(
    completions: DataFrame, key: str, round_num: int, max_length: int
) -> DataFrame:
    """Merge each text's chunk summaries into one row, which is smaller than the row the chunks came from."""
    ordered_summaries = sort_array(collect_list(struct("pos", "completion.response")))[
        "response"
    ]
    merged = completions.groupBy(key, "sentence_count", "chunk_count", "length").agg(
        F.count("*").alias("chunks"), array_join(ordered_summaries, "\n").alias("kept")
    )
    is_done = col("chunks") == 1
    final_summary = array_join(array_remove(split("kept", "\n"), ""), " ")
    pending_text = array_join(
        _split_long_sentences(split("kept", _SENTENCE_BREAK), max_length), "\n"
    )
    return merged.select(
        key,
        "sentence_count",
        lit(round_num).alias("rounds"),
        (col("chunk_count") + col("chunks")).cast("int").alias("chunk_count"),
        when(is_done, final_summary).otherwise("").alias("summary"),
        when(~is_done, nullif(pending_text, lit(""))).alias("unread"),
        col("length").alias("length_before"),
    )
