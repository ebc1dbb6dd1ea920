"""Product quantisation (Jégou et al., 2011): encode a vector as one byte per subvector.

Components are scaled and rounded to integers small enough for exact float32 multiplication and addition, so codes and
similarity estimates do not depend on a vector's position in its batch.
"""

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_SCALE = 1 << 11
_PASSES = 4
# Maximum components per subvector, and minimum subvectors per code (if the vector has enough components).
_MAX_PART_WIDTH, _MIN_PARTS = 8, 32


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantiser for unit vectors. `codebooks` has shape (subvectors, 256 codewords, subvector width)."""

    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "ProductQuantizer":
        """Fit one codebook per subvector with k-means. `sample` must hold unit vectors in random order."""
        subvectors = _split_subvectors(sample, subvector_width(sample.shape[1]))
        return cls(
            np.stack(
                [
                    _fit_codebook(subvectors[:, index])
                    for index in range(subvectors.shape[1])
                ]
            )
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as the index of the nearest codeword for each subvector."""
        subvectors = _split_subvectors(vectors, self.codebooks.shape[2]).swapaxes(0, 1)
        return np.column_stack(
            [_nearest_codewords(*pair) for pair in zip(subvectors, self.codebooks)]
        ).astype(np.uint8)

    def as_questions(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, round and pad unit query vectors for `estimate`. Queries are not encoded, which halves the error."""
        return _split_subvectors(vectors, self.codebooks.shape[2]).reshape(
            len(vectors), self.codebooks[:, 0].size
        )

    def estimate(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Estimate the cosine similarity between each query and each encoded vector."""
        decoded = self.codebooks[np.arange(codes.shape[1]), codes].reshape(
            len(codes), -1
        )
        return (
            queries @ decoded.T / (_SCALE * np.linalg.norm(decoded, axis=1).clip(min=1))
        )


def subvector_width(width: int) -> int:
    """Return the number of components per subvector for vectors of the given width."""
    return min(_MAX_PART_WIDTH, max(1, width // _MIN_PARTS))


def _split_subvectors(vectors: np.ndarray, subvector_dim: int) -> np.ndarray:
    padded = np.pad(
        np.rint(vectors * _SCALE).astype(np.float32),
        [(0, 0), (0, -vectors.shape[1] % subvector_dim)],
    )
    return padded.reshape(len(vectors), padded.shape[1] // subvector_dim, subvector_dim)


def _nearest_codewords(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    scores = points @ (2 * codewords.T)
    scores -= np.square(codewords).sum(axis=1)
    return scores.argmax(axis=1)


def _fit_codebook(points: np.ndarray) -> np.ndarray:
    """Run k-means on deduplicated points weighted by frequency, since sparse vectors produce many duplicates."""
    point_bytes = np.ascontiguousarray(points).view(f"V{points[0].nbytes}").ravel()
    _, first_indices, weights = np.unique(
        point_bytes, return_index=True, return_counts=True
    )
    codewords, points = (
        np.resize(points[np.sort(first_indices)], (_CODEBOOK_SIZE, points.shape[1])),
        points[first_indices],
    )
    for _ in range(_PASSES if len(points) > _CODEBOOK_SIZE else 0):
        labels = _nearest_codewords(points, codewords)
        counts = np.bincount(labels, weights, _CODEBOOK_SIZE)
        sums = np.column_stack(
            [
                np.bincount(labels, weights * component, _CODEBOOK_SIZE)
                for component in points.T
            ]
        )
        codewords[counts > 0] = np.rint(sums[counts > 0] / counts[counts > 0, None])
    return codewords
