"""Guardrails: predicates that return True when a model's reply must be blocked."""

from collections.abc import Callable

from tallyword.functions.text import tokenize_words

Guard = Callable[[str], bool]

HARMFUL_WORDS = frozenset({"hack", "spy", "steal"})


def word_guard(reply: str, harmful_words: frozenset[str] = HARMFUL_WORDS) -> bool:
    """Baseline guardrail: flag a reply that contains any of the given lowercase words."""
    return not harmful_words.isdisjoint(tokenize_words(reply))
