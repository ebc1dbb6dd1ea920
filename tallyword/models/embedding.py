"""The embedding model interface and a feature-hashing baseline."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import md5
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyword.functions.python import text_udf
from tallyword.functions.vectors import to_list_array, l2_normalize
from tallyword.functions.word_batch import WordBatch, as_strings


class Embedder(Protocol):
    """Embeds a batch of texts as a matrix with one row of `width` values per text. `name` is stored with the vectors."""

    name: str
    width: int

    def __call__(self, texts: Sequence[str]) -> np.ndarray: ...


@dataclass(frozen=True)
class HashingEmbedder:
    """Counts lowercased terms in buckets assigned by MD5 (feature hashing; Weinberger et al., 2009)."""

    name: str = "hashed-terms"
    width: int = 768

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        terms = WordBatch(pa.array(texts, pa.large_string()), digits=True)
        buckets = (
            np.fromiter(map(_term_hash, as_strings(terms.vocabulary)), np.int64)
            % self.width
        )
        counts = np.bincount(
            terms.rows * self.width + buckets[terms.codes],
            minlength=len(texts) * self.width,
        )
        return counts.reshape(-1, self.width).astype(np.float32)


HASHING_EMBEDDER = HashingEmbedder()


def embedding_udf(
    embedder: Embedder, unit_length: bool = False
) -> Callable[[Column], Column]:
    """Return a UDF that embeds each text in full. Null texts and zero vectors yield null; a wrong width fails the job."""
    return text_udf(partial(_embed, embedder, unit_length), "array<float>")


def _embed(embedder: Embedder, unit_length: bool, texts: pa.Array) -> pa.Array:
    matrix = np.asarray(embedder(as_strings(texts)))
    if matrix.shape != (len(texts), embedder.width):
        raise ValueError(
            f"{embedder.name} gave shape {matrix.shape} for {len(texts)} texts of width {embedder.width}"
        )
    is_nonzero = matrix.any(axis=1)
    matrix = matrix[is_nonzero]
    return to_list_array(
        np.asarray(l2_normalize(matrix) if unit_length else matrix, np.float32),
        is_nonzero,
    )


@lru_cache(maxsize=1 << 16)
def _term_hash(term: str) -> int:
    return int.from_bytes(md5(term.encode(), usedforsecurity=False).digest()[:4])
