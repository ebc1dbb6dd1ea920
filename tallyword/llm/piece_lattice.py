"""Subword segmentation lattices, with forward-backward computation of likelihoods and expected piece counts."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyword.llm.arrays import LookupTable, changes, find_runs, sums
from tallyword.llm.texts import to_utf8_buffers

# Positions more than this many bytes past a cut point are processed in blocks. Must exceed the longest piece.
_STEPS_IN_A_ROW = 1024


class PieceTrie:
    """A byte-level trie of vocabulary pieces and all 256 single bytes. A space marks the start of a word."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *map(str.encode, pieces)]
            )
        )
        children, terminal_nodes = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes[node] = piece_id
        self.children = LookupTable(children)
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[list(terminal_nodes)] = list(terminal_nodes.values())

    @classmethod
    def of_model(cls, model: bytes) -> "PieceTrie":
        """Build a trie from the pieces of a SentencePiece model that can occur in a lowercase word."""
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            piece.replace("▁", " ")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ]
        return cls(
            piece
            for piece in pieces
            if piece.removeprefix(" ").isalpha() and piece == piece.lower()
        )


class Lattice:
    """A segmentation lattice over concatenated words. Each piece occurrence is an edge between two byte positions.

    Positions that no edge spans, including word starts, are cut points that every segmentation passes through. The
    segments between cut points are independent, so computation is vectorized across them. Log-probability matrices
    have one row per piece and one column per language.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, self._word_bounds = to_utf8_buffers(
            pc.binary_replace_slice(words, 0, 0, " ")
        )
        # A space can only start a piece, so this trailing sentinel terminates every trie traversal.
        padded = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        max_ends, edges = starts + 1, []
        while len(starts):
            nodes = trie.children[nodes << 8 | padded[len(edges) :][starts]]
            active = np.flatnonzero(nodes >= 0)
            starts, nodes = starts[active], nodes[active]
            piece_ids = trie.piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[matches]
            max_ends[match_starts] = match_ends = match_starts + len(edges) + 1
            edges.append((match_starts, match_ends, piece_ids[matches]))
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*edges))
        self._is_cut = np.append(
            True, np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        )
        self._cuts = np.flatnonzero(self._is_cut)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalized over all segmentations."""
        forward = _forward_pass(
            self._starts, self._ends, self._pieces, self._is_cut, log_probabilities
        )
        return sums(
            forward[self._cuts[1:]], np.searchsorted(self._cuts, self._word_bounds)
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece for a single language, weighted by `word_counts`."""
        last = len(self._is_cut) - 1
        column = log_probabilities[:, None]
        forward = _forward_pass(
            self._starts, self._ends, self._pieces, self._is_cut, column
        )[:, 0]
        backward = _forward_pass(
            last - self._ends,
            last - self._starts,
            self._pieces,
            self._is_cut[::-1],
            column,
        )[::-1, 0]
        log_normalizers = forward[self._cuts[1:]].repeat(np.diff(self._cuts))
        forward[self._cuts] = backward[self._cuts] = 0
        log_weights = (
            forward[:-1]
            - log_normalizers
            + np.log(word_counts).repeat(np.diff(self._word_bounds))
        )
        edge_counts = np.exp(
            log_weights[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))


class _Edges(NamedTuple):
    """Lattice edges sorted by length, with their source and target indices, piece ids and processing steps."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Edges":
        return _Edges(*(column[indexer] for column in self))


def _forward_pass(
    starts: np.ndarray,
    ends: np.ndarray,
    piece_ids: np.ndarray,
    is_cut: np.ndarray,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Return the forward log-probability of each position, over all paths from the preceding cut point.

    The edges must be sorted by length.
    """
    positions = np.arange(len(is_cut))
    steps = ends - np.maximum.accumulate(positions * is_cut)[starts]
    # Edges that start at a cut point read from position 0, which always holds the initial log-probability of 0.
    edges = _Edges((positions * ~is_cut)[starts], ends, piece_ids, ends - starts, steps)
    forward = np.zeros((len(positions), log_probabilities.shape[1]))
    if (exceeds_limit := steps > _STEPS_IN_A_ROW).any():
        _sweep(forward, edges.take(~exceeds_limit), log_probabilities)
        edges = _split_into_blocks(
            forward, edges.take(exceeds_limit), log_probabilities
        )
    _sweep(forward, edges, log_probabilities)
    return forward


def _sweep(values: np.ndarray, edges: _Edges, log_probabilities: np.ndarray) -> None:
    """Accumulate path scores in place. Edges of equal step and length have distinct targets, so they are batched."""
    # Downcast the steps so that NumPy can use radix sort.
    edges = edges.take(
        np.argsort(
            edges.steps.astype(np.min_scalar_type(edges.steps.max())), kind="stable"
        )
    )
    for start, count in zip(*find_runs(changes(edges.steps, edges.lengths))):
        batch = slice(start, start + count)
        path_scores = values.take(
            edges.sources[batch], axis=0
        ) + log_probabilities.take(edges.pieces[batch], axis=0)
        if edges.lengths[start] > 1:
            np.logaddexp(
                path_scores, values.take(edges.targets[batch], axis=0), out=path_scores
            )
        values[edges.targets[batch]] = path_scores


def _split_into_blocks(
    forward: np.ndarray, edges: _Edges, log_probabilities: np.ndarray
) -> _Edges:
    """Split the tails of long segments into independent blocks and return the edges with block-relative steps.

    A block's final values are a linear function of the values just before it. The transfer matrices of all blocks are
    computed together, then chained to fill in `forward` before each block, so n positions take O(sqrt(n)) steps.
    """
    max_len = int(edges.lengths.max())
    n_languages = forward.shape[1]
    block_size = max(2 * max_len, math.isqrt(edges.steps.max()))
    ring_size = max_len + 1
    lookback = np.arange(-max_len, 0)
    depths, steps = np.divmod(edges.steps - _STEPS_IN_A_ROW - 1, block_size)
    first_edges = np.flatnonzero((steps == 0) & (edges.lengths == 1))
    first_edges = first_edges[np.argsort(edges.targets[first_edges])]
    block_starts = edges.targets[first_edges]
    depths = depths[first_edges]

    transfer = np.full((len(block_starts), ring_size, max_len, n_languages), -np.inf)
    transfer[:, lookback % ring_size, np.arange(max_len)] = 0
    offsets = ring_size * np.searchsorted(block_starts, edges.targets - steps)
    ring_edges = edges._replace(
        sources=offsets + (steps - edges.lengths) % ring_size,
        targets=offsets + steps % ring_size,
        steps=steps,
    )
    _sweep(
        transfer.reshape(-1, max_len, n_languages),
        ring_edges,
        log_probabilities[:, None],
    )
    for depth in range(1, depths.max() + 1):
        blocks = np.flatnonzero(depths == depth)
        path_scores = (
            transfer[blocks - 1][:, (block_size + lookback) % ring_size]
            + forward[block_starts[blocks - 1, None] + lookback][:, None]
        )
        forward[block_starts[blocks, None] + lookback] = np.logaddexp.reduce(
            path_scores, axis=2
        )
    return edges._replace(steps=steps)
