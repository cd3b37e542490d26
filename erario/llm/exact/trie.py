"""A compressed radix trie of byte strings that spills whole subtrees to disk."""

import pickle
from collections import Counter
from collections.abc import Callable, Iterator

from erario.llm.spill import create_spill_file

# Approximate Python memory overhead of one key's nodes and value.
_OVERHEAD_BYTES_PER_KEY = 500


class _TrieNode:
    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes, value: object = None):
        self.label = label
        self.value = value
        self.children: dict[int, _TrieNode] = {}


class _SpilledSubtree:
    """A subtree's entries spilled to disk, along with the longest common prefix of their keys."""

    def __init__(self):
        self._file = create_spill_file()
        self._count = 0
        self.prefix = b""

    def add(self, key: bytes, value: object) -> None:
        self.prefix = (
            self.prefix[: _common_prefix_length(self.prefix, key, 0)]
            if self._count
            else key
        )
        self._count += 1
        pickle.dump((key, value), self._file)

    def read(self) -> Iterator[tuple[bytes, object]]:
        with self._file as file:
            file.seek(0)
            for _ in range(self._count):
                yield pickle.load(file)


class PatriciaTrie[Value]:
    """A map from byte strings to values. Values with the same key are merged by `combine` in its terminal node.

    When the trie exceeds `memory` bytes, its largest subtree is spilled to disk. Subsequent keys in that subtree are
    appended to the spill file.
    """

    def __init__(self, combine: Callable[[Value, Value], Value], memory: int):
        self._combine = combine
        self._memory = memory
        self._root = _TrieNode(b"")
        self._weights: Counter[int] = Counter()
        self._spills: dict[int, _SpilledSubtree] = {}
        self.held = 0

    def add(self, key: bytes, value: Value) -> None:
        """Insert a key-value pair. The value must not be None."""
        if key and key[0] in self._spills:
            self._spills[key[0]].add(key, value)
        elif (added_bytes := self._insert(key, value)) and key:
            self._weights[key[0]] += added_bytes
            self.held += added_bytes
            while self.held > self._memory:
                self._spill_heaviest()

    def drain(self) -> Iterator[tuple[bytes, Value]]:
        """Yield each distinct key with its merged value, emptying the trie.

        Spilled subtrees are rebuilt one at a time with their common prefix stripped, and may spill again.
        """
        prefix, pending_spills = b"", []
        while True:
            yield from _iter_entries(self._root, prefix)
            pending_spills.extend((prefix, spill) for spill in self._spills.values())
            self._root, self._weights, self._spills, self.held = (
                _TrieNode(b""),
                Counter(),
                {},
                0,
            )
            if not pending_spills:
                return
            prefix, spill = pending_spills.pop()
            prefix += spill.prefix
            for key, value in spill.read():
                self.add(key[len(spill.prefix) :], value)

    def _insert(self, key: bytes, value: Value) -> int:
        """Insert or merge a value in memory and return the estimated number of bytes added."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                node.children[key[depth]] = _TrieNode(key[depth:], value)
                return len(key) - depth + _OVERHEAD_BYTES_PER_KEY
            prefix_length = _common_prefix_length(child.label, key, depth)
            if prefix_length < len(child.label):
                split_node = node.children[key[depth]] = _TrieNode(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, depth = child, depth + prefix_length
        if node.value is None:
            node.value = value
            return _OVERHEAD_BYTES_PER_KEY
        node.value = self._combine(node.value, value)
        return 0

    def _spill_heaviest(self) -> None:
        first_byte = max(self._weights, key=self._weights.get)
        self.held -= self._weights.pop(first_byte)
        spill = self._spills[first_byte] = _SpilledSubtree()
        for key, value in _iter_entries(self._root.children.pop(first_byte), b""):
            spill.add(key, value)


def _iter_entries(root: _TrieNode, prefix: bytes) -> Iterator[tuple[bytes, object]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        prefix += node.label
        if node.value is not None:
            yield prefix, node.value
        stack.extend((prefix, child) for child in node.children.values())


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    """Return the length of the longest common prefix of `label` and `key[start:]`."""
    if key.startswith(label, start):
        return len(label)
    size = 16
    while key.startswith(label[:size], start):
        size *= 4
    size = min(size, len(label), len(key) - start)
    diff_bits = int.from_bytes(label[:size]) ^ int.from_bytes(key[start : start + size])
    return size - (diff_bits.bit_length() + 7) // 8
