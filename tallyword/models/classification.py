"""Zero-shot and few-shot classifiers, which need no training and receive their labels with each call."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_size, lit, transform

from tallyword.functions.columns import nested_literal, argmax_label, bind_once
from tallyword.functions.text import (
    cues_in,
    append_bigrams,
    remove_negated_phrases,
    words,
    tokenize_words,
)


@dataclass(frozen=True)
class Label:
    """A class label with an optional description and examples."""

    name: str
    description: str = ""
    examples: tuple[str, ...] = ()


# (text, labels, task description) -> struct(label, score); null for a null text.
Classifier = Callable[[Column, Sequence[Label], str | None], Column]


def classify(
    text: Column,
    labels: Sequence[Label | str],
    classifier: Classifier,
    task: str | None = None,
) -> Column:
    """Return struct(label, score) for each text, or null if `labels` is empty. Labels may be plain strings."""
    if not labels:
        return lit(None).cast("struct<label: string, score: int>")
    return classifier(
        text,
        [Label(label) if isinstance(label, str) else label for label in labels],
        task,
    )


def by_label_words(
    text: Column, labels: Sequence[Label], task: str | None = None
) -> Column:
    """Baseline classifier: pick the label whose name shares the most distinct words with the text. The first wins ties."""
    return _best_label_by_overlap(
        words(text), labels, [set(tokenize_words(label.name)) for label in labels]
    )


def by_examples(
    text: Column, labels: Sequence[Label], task: str | None = None
) -> Column:
    """Baseline classifier: match the text against label names, descriptions and examples.

    A label's features are the unigrams and bigrams unique to that label. The label with the most features in the
    text is selected. Negated phrases, as in "no refund, please", are ignored.
    """
    label_features = [
        set().union(*map(cues_in, [label.name, label.description, *label.examples]))
        for label in labels
    ]
    feature_counts = Counter(
        feature for features in label_features for feature in features
    )
    unique_features = [
        {feature for feature in features if feature_counts[feature] == 1}
        for features in label_features
    ]
    return _best_label_by_overlap(
        append_bigrams(words(remove_negated_phrases(text))), labels, unique_features
    )


def _best_label_by_overlap(
    text_features: Column, labels: Sequence[Label], label_features: Sequence[set[str]]
) -> Column:
    feature_arrays = nested_literal(
        [sorted(features) for features in label_features], "array<array<string>>"
    )
    overlaps = bind_once(
        text_features,
        lambda terms: transform(
            feature_arrays,
            lambda features: array_size(array_intersect(terms, features)),
        ),
    )
    return argmax_label([label.name for label in labels], overlaps)
