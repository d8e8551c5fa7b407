"""An adaptive radix tree (ART) over byte strings, based on Leis, Kemper and Neumann (2013).

Each node branches on one byte. Its layout grows with its fan-out: sorted arrays of 4 and 16, then
48 indexed slots, then a direct lookup table of 256. Path compression skips non-branching bytes.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator


class Node:
    """The subtree of keys with prefix ``key[:depth]``, which also serves as its compressed path."""

    __slots__ = ("key", "depth", "branches")

    def __init__(self, key: bytes, depth: int):
        self.key = key
        self.depth = depth
        self.branches = None

    def child(self, byte: int) -> "Node | None":
        return self.branches and self.branches.get(byte)

    def children(self) -> list["Node"]:
        """Return the direct children in key order."""
        return [child for _, child in self.branches.items()] if self.branches else []

    def attach(self, child: "Node") -> None:
        """Insert or replace a child at its branching byte, growing the layout if needed."""
        byte = child.key[self.depth]
        if self.branches is None:
            self.branches = Sorted4()
        elif self.branches.is_full() and self.branches.get(byte) is None:
            self.branches = self.branches.larger(self.branches.items())
        self.branches.put(byte, child)


class RadixTree:
    """A set of byte strings in which one key may be a prefix of another."""

    def __init__(self, keys: Iterable[bytes] = ()):
        self.root = Node(b"", 0)
        for key in keys:
            self.insert(key)

    def insert(self, key: bytes) -> Node:
        """Return the node for ``key``, creating it if it does not exist."""
        node = self.root
        while node.depth < len(key):
            child = node.child(key[node.depth])
            if child is None:
                child = Node(key, len(key))
                node.attach(child)
            elif (
                prefix_len := _common_prefix_length(key, child, node.depth)
            ) < child.depth:
                child, old_child = Node(key, prefix_len), child
                child.attach(old_child)
                node.attach(child)
            node = child
        return node


def _common_prefix_length(key: bytes, node: Node, start: int) -> int:
    """Return the common prefix length of a key and a node's path, assumed equal up to ``start``."""
    stop = min(len(key), node.depth)
    diff_bits = int.from_bytes(key[start:stop]) ^ int.from_bytes(node.key[start:stop])
    return stop - (diff_bits.bit_length() + 7) // 8


class Direct256:
    """Node256 layout: a child array indexed directly by byte value."""

    __slots__ = ("_children",)

    def __init__(self, items: Iterable[tuple[int, Node]]):
        self._children = [None] * 256
        for byte, child in items:
            self.put(byte, child)

    def is_full(self) -> bool:
        return False

    def get(self, byte: int) -> Node | None:
        return self._children[byte]

    def put(self, byte: int, child: Node) -> None:
        self._children[byte] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, child) for byte, child in enumerate(self._children) if child)


class Indexed48:
    """Node48 layout: a 256-byte index of 1-based slots in the child array."""

    __slots__ = ("_slots", "_children")
    capacity, larger = 48, Direct256

    def __init__(self, items: Iterable[tuple[int, Node]]):
        self._slots = bytearray(256)
        self._children = [None]
        for byte, child in items:
            self.put(byte, child)

    def is_full(self) -> bool:
        return len(self._children) > self.capacity

    def get(self, byte: int) -> Node | None:
        return self._children[self._slots[byte]]

    def put(self, byte: int, child: Node) -> None:
        if not self._slots[byte]:
            self._slots[byte] = len(self._children)
            self._children.append(None)
        self._children[self._slots[byte]] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        return (
            (byte, self._children[slot])
            for byte, slot in enumerate(self._slots)
            if slot
        )


class Sorted16:
    """Node16 layout: parallel arrays of key bytes and children, sorted by byte."""

    __slots__ = ("_bytes", "_children")
    capacity, larger = 16, Indexed48

    def __init__(self, items: Iterable[tuple[int, Node]] = ()):
        self._bytes, self._children = bytearray(), []
        for byte, child in items:
            self.put(byte, child)

    def is_full(self) -> bool:
        return len(self._children) == self.capacity

    def get(self, byte: int) -> Node | None:
        index = self._bytes.find(byte)
        return self._children[index] if index >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        index = bisect_left(self._bytes, byte)
        if byte not in self._bytes:
            self._bytes.insert(index, byte)
            self._children.insert(index, None)
        self._children[index] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self._bytes, self._children, strict=True)


class Sorted4(Sorted16):
    """Node4 layout: the initial layout of every inner node."""

    __slots__ = ()
    capacity, larger = 4, Sorted16
