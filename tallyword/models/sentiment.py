"""Sentiment models: functions that map a text column to a score from -1 to 1."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column

from tallyword.functions.sql_expression import SqlExpression, bind_once_sql
from tallyword.functions.text import NEGATED_PHRASE, words_sql

SentimentModel = Callable[[Column], Column]

# Sentiment lexicon of common English words used about products, food and service.
POSITIVE_WORDS = """
    amazing attentive awesome beautiful best brilliant charming clean comfortable cosy delicious delighted delightful
    enjoy enjoyed excellent exceptional fabulous fantastic favorite favourite fresh friendly generous glad good
    grateful great happy helpful impressed impressive love loved lovely nice outstanding perfect perfectly pleasant
    pleased recommend reliable satisfied superb tasty thank thanks welcoming wonderful wonderfully worth
""".split()
NEGATIVE_WORDS = """
    angry annoyed annoying appalling awful bad bland broken burnt careless cold complaint damaged defective dirty
    disappointed disappointing disgusting dreadful faulty filthy forgot frustrated furious greasy hate hated horrible
    ignored inedible nasty noisy overcooked overpriced poor rude slow soggy stale sticky tasteless terrible
    unacceptable undercooked unfriendly unhappy unhelpful upset useless waste worse worst wrong
""".split()


def make_word_count_sentiment(
    positive: Sequence[str], negative: Sequence[str]
) -> SqlExpression:
    """Build a model from lowercase word lists that scores (positive - negative) / total matches, or 0 if none match."""
    score = f"{_net_sentiment_sql('found', positive)} / greatest(array_size(found), 1)"
    return SqlExpression(
        "text STRING",
        bind_once_sql("found", _found("text", [*positive, *negative]), score),
    )


def _build_lexicon_model() -> SqlExpression:
    lexicon = POSITIVE_WORDS + NEGATIVE_WORDS
    negated_phrases = (
        f"""array_join(regexp_extract_all(text, r"{NEGATED_PHRASE}", 0), ' ')"""
    )
    negated_score = bind_once_sql(
        "negated",
        _found(negated_phrases, lexicon),
        _net_sentiment_sql("negated", POSITIVE_WORDS),
    )
    score = f"({_net_sentiment_sql('found', POSITIVE_WORDS)} - 2 * {negated_score}) / (array_size(found) + 1)"
    return SqlExpression(
        "text STRING", bind_once_sql("found", _found("text", lexicon), score)
    )


def _filter_words_sql(words: str, vocabulary: Sequence[str]) -> str:
    if not all(map(str.isalpha, vocabulary)):
        raise ValueError("a word consists of letters only")
    return f"filter({words}, word -> word IN ({', '.join(map(repr, vocabulary))}))"


def _found(text: str, vocabulary: Sequence[str]) -> str:
    return _filter_words_sql(words_sql(text), vocabulary)


def _net_sentiment_sql(matched_words: str, positive: Sequence[str]) -> str:
    return f"(2 * array_size({_filter_words_sql(matched_words, positive)}) - array_size({matched_words}))"


# Baseline model: (positive - negative) / (total matches + 1). Negation flips a word's polarity.
lexicon_sentiment = _build_lexicon_model()
