"""Merkle tree nodes that cache the SHA-256 midstate before each child.

Digests are lowercase hex strings, so each child fills exactly one SHA-256 block. Recomputing a parent with one child
replaced can therefore skip the blocks to the left of that child.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256

FAN_OUT = 8

_DIGEST_BYTES = 64


class ParentNode:
    """An internal node that hashes up to FAN_OUT children and caches the hash state before each one."""

    def __init__(self, children: Sequence[bytes]):
        state, self._states = sha256(), []
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self._right_of = [
            b"".join(children[slot + 1 :]) for slot in range(len(children))
        ]
        self.siblings = [
            b"".join(children[:slot]) + right
            for slot, right in enumerate(self._right_of)
        ]

    def replacing(self, slot: int, child: bytes) -> bytes:
        """Return the digest with `child` substituted at `slot`, hashing only that child and its right siblings."""
        state = self._states[slot].copy()
        state.update(child + self._right_of[slot])
        return state.hexdigest().encode()


# A node's ancestors from its parent upward, each paired with the slot of the child on the path.
Path = list[tuple[ParentNode, int]]


def compute_root(node: bytes, path: Path) -> bytes:
    """Recompute the root digest by hashing `node` up through `path`."""
    for parent, slot in path:
        node = parent.replacing(slot, node)
    return node


def path_from_proof(
    node: bytes, slots: Iterable[int], siblings: Iterable[bytes]
) -> Path:
    """Rebuild the ancestors of `node` from the slot and concatenated sibling digests at each level."""
    path = []
    for slot, digests in zip(slots, siblings, strict=True):
        children = [
            digests[start : start + _DIGEST_BYTES]
            for start in range(0, len(digests), _DIGEST_BYTES)
        ]
        parent = ParentNode([*children[:slot], node, *children[slot:]])
        path.append((parent, slot))
        node = parent.digest
    return path


def tree_height(num_nodes: int, fan_out: int = FAN_OUT) -> int:
    """Return the number of levels needed to reduce `num_nodes` nodes to a single root."""
    return 0 if num_nodes <= 1 else 1 + tree_height(-(-num_nodes // fan_out), fan_out)


class Subtree:
    """A tree of `levels` levels over consecutive nodes, which must reduce to one root. A single child is hashed too."""

    def __init__(self, nodes: Sequence[bytes], levels: int):
        self._levels = []
        for _ in range(levels):
            self._levels.append(
                [
                    ParentNode(nodes[start : start + FAN_OUT])
                    for start in range(0, len(nodes), FAN_OUT)
                ]
            )
            nodes = [parent.digest for parent in self._levels[-1]]
        [self.digest] = nodes

    def path(self, position: int) -> Path:
        """Return the ancestors of the node at `position`."""
        path = []
        for parents in self._levels:
            position, slot = divmod(position, FAN_OUT)
            path.append((parents[position], slot))
        return path
