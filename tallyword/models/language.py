"""Language detectors: functions that map a text column to a language name."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array

from tallyword.functions.columns import argmax_label, bind_once
from tallyword.functions.text import count_in_vocabulary, words

LanguageDetector = Callable[[Column], Column]

# The most common stop words of each language, excluding those that are also common in another.
COMMON_WORDS = {
    "English": """about and are be but can for from good has have hello here i is it my not of please that the they
        this to we what with you your""",
    "German": """aber auf bin bitte das dem den der die ein eine es für gut habe hallo hier ich ihr ist kein mein mit
        nicht sie sind und von wie wir zu""",
    "French": """ai avec bon bonjour ce ceci cela dans de est et ici il ils je la le les mais mon nous pas pour que
        sont suis sur un une votre vous""",
}


def common_word_language(
    text: Column, common_words: Mapping[str, str] = COMMON_WORDS
) -> Column:
    """Baseline detector: pick the language with the most common-word matches. The first listed wins ties."""
    match_counts = bind_once(
        words(text),
        lambda tokens: array(
            *(count_in_vocabulary(tokens, w.split()) for w in common_words.values())
        ),
    )
    return argmax_label(list(common_words), match_counts)["label"]
