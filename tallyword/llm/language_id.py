"""Language identification using unigram models over a fixed subword vocabulary (based on Kudo, 2018).

Each language has its own piece probabilities, fitted by expectation maximization. The probability of a text is
marginalized over all segmentations, so no language is penalized by a segmentation that favors another. Pieces do not
cross word boundaries, so the marginal factorizes over words and is computed once per distinct word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.functions.word_batch import WordBatch
from tallyword.llm.arrays import slice_by_weight
from tallyword.llm.piece_lattice import Lattice, PieceTrie
from tallyword.llm.steps import (
    Columns,
    map_batches,
    map_texts,
    ensure_parallelism,
    stored,
)
from tallyword.llm.texts import rebatch_by_text_size
from tallyword.llm.vocabularies import PIECE_MODEL, read_vocabulary

UNDETERMINED = "und"

_TEXT_CHUNK_BYTES = 2 << 20
_LATTICE_CELLS = 1 << 18
_REMEMBERED_BYTES = 16 << 20
# Interpolation weights for smoothing each language with the cross-language average and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: the languages, their log-priors, and log-probabilities indexed by piece and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie

    def predict(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's language from its text alone.

        Returns the `keep` columns, lang_pred and score (the posterior probability). Texts that are null or contain no
        letters get `und` and a score of 0, as do all texts if the model has no languages. Ties are broken by language
        sort order. Texts are never truncated. Output columns replace `keep` columns with the same name, and an empty
        input gives an empty result.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)
        score_cache = _WordScores(len(self.languages))

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            return model.value._identify(batch["text"], score_cache)

        return map_texts(
            documents,
            predict_batch,
            "lang_pred string, score double",
            keep,
            _TEXT_CHUNK_BYTES,
        )

    def _identify(self, texts: pa.Array, score_cache: "_WordScores") -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = WordBatch(texts.fill_null(""))
        word_scores = score_cache.of(words.vocabulary, self)
        text_scores = np.column_stack(
            [
                np.bincount(words.rows, row[words.codes], len(texts))
                for row in word_scores
            ]
        )
        log_joint = text_scores + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.bincount(words.rows, minlength=len(texts)) > 0
        labels = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take((log_joint.argmax(axis=1) + 1) * has_letter),
            "score": posterior * has_letter,
        }


class _WordScores:
    """A size-limited, per-task cache of word scores. Entries are never evicted, since frequent words appear early."""

    def __init__(self, languages: int):
        self._words = pa.array([], pa.large_string())
        self._scores = np.empty((languages, 0))

    def of(self, words: pa.Array, model: LanguageIdentifier) -> np.ndarray:
        """Return the log-likelihoods of `words`, which must be distinct, with one row per language."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        scores = np.empty((len(model.languages), len(words)))
        is_miss = np.ones(len(words), bool)
        scores[:, positions[hits]], is_miss[positions[hits]] = (
            self._scores[:, hits],
            False,
        )
        misses = np.flatnonzero(is_miss)
        for chunk, lattice in _iter_lattices(
            words.take(misses), model.trie, len(model.languages)
        ):
            scores[:, misses[chunk]] = lattice.log_likelihoods(
                model.log_probabilities
            ).T
        if self._words.nbytes + self._scores.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._scores = np.hstack([self._scores, scores[:, misses]])
        return scores


def train_language_identifier(
    train_df: DataFrame, model_path: str | None = None, iterations: int = 4
) -> LanguageIdentifier:
    """Train a language identifier on all words in rows with non-null text and lang. Rows are not deduplicated.

    `model_path` is the SentencePiece model that supplies the vocabulary. The texts are scanned once; each iteration
    then runs on the distinct words of each language. The model has one value per piece and language, regardless of
    corpus size. An empty input gives a model with no languages. Other columns are ignored.
    """
    trie = PieceTrie.of_model(read_vocabulary(model_path, PIECE_MODEL))
    examples = ensure_parallelism(train_df.select("lang", "text").dropna())
    partial_counts = map_batches(
        examples, _count_words, "lang string, word string, count bigint"
    )
    words = stored(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count")),
        "language-words",
    )
    totals = dict(sorted(words.groupBy("lang").sum("count").collect()))
    languages = list(totals)
    sizes = np.array(list(totals.values()), float)

    log_probabilities = np.full(
        (len(trie.pieces), len(languages)), -np.log(len(trie.pieces))
    )
    model = LanguageIdentifier(
        languages, np.log(sizes / sizes.sum()), log_probabilities, trie
    )
    for _ in range(iterations if languages else 0):
        model = LanguageIdentifier(
            languages,
            model.log_priors,
            _smooth_counts(_piece_counts(words, model)),
            trie,
        )
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in rebatch_by_text_size(
                [batch.filter(pc.equal(batch["lang"], language))], _TEXT_CHUNK_BYTES
            ):
                words = WordBatch(chunk["text"])
                counts = np.bincount(words.codes)
                yield {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.vocabulary,
                    "count": counts,
                }


def _piece_counts(words: DataFrame, model: LanguageIdentifier) -> np.ndarray:
    """Compute the expected count of each piece per language."""
    bc_model = words.sparkSession.sparkContext.broadcast(model)
    task_counts = map_batches(
        ensure_parallelism(words),
        partial(_expectation_step, model=bc_model),
        "cell bigint, uses double",
    )
    totals = task_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    bc_model.destroy()
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _expectation_step(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[Columns]:
    params = model.value
    counts = np.zeros_like(params.log_probabilities)
    for batch in batches:
        for language in batch["lang"].unique():
            group = batch.filter(pc.equal(batch["lang"], language))
            lang_idx = params.languages.index(language.as_py())
            log_probabilities = np.ascontiguousarray(
                params.log_probabilities[:, lang_idx]
            )
            for chunk, lattice in _iter_lattices(
                group["word"], params.trie, languages=1
            ):
                counts[:, lang_idx] += lattice.expected_counts(
                    log_probabilities, group["count"][chunk].to_numpy()
                )
    nonzero_idx = np.flatnonzero(counts)
    yield {"cell": nonzero_idx, "uses": counts.flat[nonzero_idx]}


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert piece counts to smoothed log-probabilities.

    A piece unseen in every language gets the same probability in each, so an unknown script favors none of them.
    """
    probs = counts / counts.sum(axis=0)
    mixture = (1 - _POOLED_SHARE - _UNIFORM_SHARE) * probs + _POOLED_SHARE * probs.mean(
        axis=1, keepdims=True
    )
    return np.log(mixture + _UNIFORM_SHARE / len(counts))


def _iter_lattices(
    words: pa.Array, trie: PieceTrie, languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_weight(
        pc.binary_length(words).to_numpy(), max(1, _LATTICE_CELLS // languages)
    ):
        yield chunk, Lattice(words[chunk], trie)
