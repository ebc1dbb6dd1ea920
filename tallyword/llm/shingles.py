"""Word shingle sets: construction, similarity sketches and exact Jaccard comparison."""

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyword.llm.arrays import (
    changes,
    factorize,
    hash_columns,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from tallyword.llm.texts import Words

_EMPTY = np.iinfo(np.uint64).max


class ShingleSets:
    """The distinct shingles of `width` lowercased words for each text in a batch, stored as sorted 64-bit hashes.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts, lower=True)
        text_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
        padded = np.zeros(words.offsets[-1] + (width - 1) * len(texts), np.uint64)
        padded[concat_ranges(text_starts, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingle_starts = concat_ranges(text_starts, counts)
        hashes = hash_columns(
            (padded[shift:][shingle_starts] for shift in range(width)),
            len(shingle_starts),
        )

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = changes(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[distinct_mask]
        self.sizes = sums(distinct_mask, offsets)
        self.offsets = lengths_to_offsets(self.sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each shingle set."""
        return [
            blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(self.offsets)
        ]

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row of `n_bins` values per set.

        Each round hashes every shingle to a bin, and a bin keeps the minimum value from the earliest round that
        hit it. After `n_bins` rounds, each further round assigns all shingles to a single bin, so every bin of a
        non-empty set gets filled. Two sketches match in a bin with probability equal to their Jaccard similarity,
        and the number of matches obeys Chernoff bounds. A set is skipped once all its bins are filled.
        """
        sketches = np.full((len(self.sizes), n_bins), _EMPTY)
        round_bits = (2 * n_bins).bit_length()
        unfilled = np.flatnonzero(self.sizes)
        next_round = 0
        while len(unfilled):
            rounds = np.arange(
                next_round,
                min(2 * n_bins, next_round + 1 + next_round // 2),
                dtype=np.uint64,
            )[:, None]
            hashes = mix_hash(
                self.hashes[concat_ranges(self.offsets[unfilled], self.sizes[unfilled])]
                ^ mix_hash(rounds)
            )
            bin_ids = np.where(
                rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds - n_bins
            ).view(np.int64)
            bin_ids += (unfilled * n_bins).repeat(self.sizes[unfilled])
            values = rounds << (64 - round_bits) | hashes >> round_bits
            np.minimum.at(sketches.ravel(), bin_ids.ravel(), values.ravel())
            unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY]
            next_round = next_round + len(rounds)
        return sketches

    def merge_similar(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Assign each set the minimum label in its connected component.

        Two sets are connected if they share a label or their Jaccard similarity is at least `threshold`. Sets with
        the highest mean shingle frequency are processed first, since they tend to connect the rest. Pairs are
        skipped if they are already connected or have too few shingles that occur in any other set.
        """

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlap >= threshold.numerator * (
                total_size - overlap
            )

        codes = factorize(self.hashes)
        frequency = np.bincount(codes)[codes]
        shared_codes = codes[frequency > 1]
        shared_sizes = sums(frequency > 1, self.offsets)
        offsets = lengths_to_offsets(shared_sizes)
        candidates = np.flatnonzero(
            meets_threshold(shared_sizes, self.sizes + shared_sizes) & (self.sizes > 0)
        )
        pending = candidates[
            np.argsort(
                -sums(frequency, self.offsets)[candidates] / self.sizes[candidates]
            )
        ]

        labels = labels.copy()
        pivot_by_code = np.full(len(codes), -1, np.int32)
        while len(pending) and len(
            others := pending[labels[pending] != labels[pending[0]]]
        ):
            pivot, pending = pending[0], pending[1:]
            max_overlap = np.minimum(shared_sizes[others], shared_sizes[pivot])
            others = others[
                meets_threshold(max_overlap, self.sizes[others] + self.sizes[pivot])
            ]
            pivot_by_code[shared_codes[offsets[pivot] : offsets[pivot + 1]]] = pivot
            in_pivot = (
                pivot_by_code[
                    shared_codes[concat_ranges(offsets[others], shared_sizes[others])]
                ]
                == pivot
            )
            overlap = sums(in_pivot, lengths_to_offsets(shared_sizes[others]))
            linked = labels[
                np.append(
                    others[
                        meets_threshold(overlap, self.sizes[others] + self.sizes[pivot])
                    ],
                    pivot,
                )
            ]
            labels[np.isin(labels, linked)] = linked.min()
        return labels
