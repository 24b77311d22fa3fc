"""A compressed radix trie of byte strings (Morrison, 1968)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np


@dataclass(slots=True)
class Trie:
    """A node and its subtree. ``label`` is the incoming edge label; a non-None ``value`` marks a terminal node."""

    label: bytes = b""
    children: dict[int, Trie] = field(default_factory=dict)
    value: Any = None

    def insert(self, key: bytes) -> Trie:
        """Return the node for ``key``, creating it if needed. Only identical keys map to the same node."""
        node, pos = self, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = Trie(key[pos:])
            elif not key.startswith(child.label, pos):
                child = child._split(
                    _common_prefix_length(
                        child.label, key[pos : pos + len(child.label)]
                    )
                )
            node.children[key[pos]] = child
            node, pos = child, pos + len(child.label)
        return node

    def terminals(self) -> Iterator[tuple[bytes, Any]]:
        """Yield ``(key, value)`` for each terminal node."""
        stack = [(b"", self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((key, child) for child in node.children.values())

    def _split(self, length: int) -> Trie:
        """Move the first ``length`` bytes of this node's label to a new parent node and return the parent."""
        parent = Trie(self.label[:length], {self.label[length]: self})
        self.label = self.label[length:]
        return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length
