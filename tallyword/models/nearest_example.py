"""Nearest-neighbor batch classifiers that assign each text the label of its most similar description or example."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tallyword.functions.word_batch import WordBatch
from tallyword.models.classification import Label

# (texts, labels, task description) -> a label name for each text.
BatchClassifier = Callable[
    [Sequence[str], Sequence[Label], str | None], Sequence[str | None]
]

_MAX_PAIRS_PER_BATCH = 1 << 22


def by_shared_words(
    texts: Sequence[str], labels: Sequence[Label], task: str | None = None
) -> list[str]:
    """Label each text by the name, description or example sharing the most distinct words with it. The first wins ties."""
    entries = [
        (label.name, entry)
        for label in labels
        for entry in (label.name, label.description, *label.examples)
    ]
    return _nearest_labels(texts, entries, lambda intersection, union: intersection)


def by_jaccard(
    texts: Sequence[str], labels: Sequence[Label], task: str | None = None
) -> list[str]:
    """Label each text by the description or example with the highest word-level Jaccard similarity.

    Ties go to the label name that sorts first.
    """
    entries = sorted(
        (label.name, entry)
        for label in labels
        for entry in (label.description, *label.examples)
    )
    return _nearest_labels(
        texts, entries, lambda intersection, union: intersection / union.clip(min=1)
    )


def _nearest_labels(
    texts: Sequence[str],
    entries: list[tuple[str, str]],
    similarity: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[str]:
    """Return the label of the most similar entry for each text.

    `similarity` receives the intersection and union sizes of the word sets for each (text, entry) pair.
    """
    names, entry_texts = zip(*entries)
    words = WordBatch(pa.array([*entry_texts, *texts], pa.large_string()))
    rows, codes = np.divmod(np.unique(words.rows << 32 | words.codes), 1 << 32)
    word_counts = np.bincount(rows, minlength=len(names) + len(texts))
    pairs = pa.table({"row": rows, "word": codes})
    entry_words = pairs.filter(rows < len(names)).rename_columns(["entry", "word"])

    nearest = []
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // (len(names) + len(entry_words)))
    for start in range(len(names), len(word_counts), batch_size):
        batch_counts = word_counts[start : start + batch_size]
        matches = pairs[
            slice(*np.searchsorted(rows, [start, start + batch_size]))
        ].join(entry_words, "word", join_type="inner")
        flat_idx = (matches["row"].to_numpy() - start) * len(names) + matches[
            "entry"
        ].to_numpy()
        intersection = np.bincount(
            flat_idx, minlength=len(batch_counts) * len(names)
        ).reshape(len(batch_counts), -1)
        nearest.extend(
            similarity(
                intersection,
                batch_counts[:, None] + word_counts[: len(names)] - intersection,
            ).argmax(axis=1)
        )
    return [names[entry_idx] for entry_idx in nearest]
