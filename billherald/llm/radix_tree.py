"""An adaptive radix tree (Leis, Kemper and Neumann, "The Adaptive Radix Tree", 2013).

Each node branches on one byte and stores its children in the smallest of four layouts that fits them. Path
compression collapses a chain of single-child nodes into the prefix of the node below it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from os.path import commonprefix
from typing import Any

Branches = Iterable[tuple[int, "Node"]]


class Layout256:
    """A 256-slot child array indexed directly by key byte."""

    __slots__ = ("children",)

    def __init__(self, branches: Branches):
        self.children: list[Node | None] = [None] * 256
        for label, child in branches:
            self.with_child(label, child)

    def find(self, label: int) -> Node | None:
        return self.children[label]

    def with_child(self, label: int, child: Node) -> Layout:
        self.children[label] = child
        return self

    def branches(self) -> Branches:
        return ((label, child) for label, child in enumerate(self.children) if child)


class Layout48:
    """A lookup table mapping each key byte to a 1-based index into the child array."""

    __slots__ = ("numbers", "children")
    CAPACITY = 48

    def __init__(self, branches: Branches):
        self.numbers, self.children = bytearray(256), []
        for label, child in branches:
            self.with_child(label, child)

    def find(self, label: int) -> Node | None:
        return self.children[self.numbers[label] - 1] if self.numbers[label] else None

    def with_child(self, label: int, child: Node) -> Layout:
        if len(self.children) == self.CAPACITY:
            return Layout256(self.branches()).with_child(label, child)
        self.children.append(child)
        self.numbers[label] = len(self.children)
        return self

    def branches(self) -> Branches:
        return (
            (label, self.children[slot - 1])
            for label, slot in enumerate(self.numbers)
            if slot
        )


class Layout16:
    """Parallel arrays of sorted key bytes and their children."""

    __slots__ = ("labels", "children")
    CAPACITY, LARGER = 16, Layout48

    def __init__(self, branches: Branches = ()):
        self.labels, self.children = bytearray(), [None] * self.CAPACITY
        for label, child in branches:
            self.with_child(label, child)

    def find(self, label: int) -> Node | None:
        slot = self.labels.find(label)
        return self.children[slot] if slot >= 0 else None

    def with_child(self, label: int, child: Node) -> Layout:
        if len(self.labels) == self.CAPACITY:
            return self.LARGER(self.branches()).with_child(label, child)
        slot = bisect_left(self.labels, label)
        self.labels.insert(slot, label)
        self.children[slot:] = [child, *self.children[slot:-1]]
        return self

    def branches(self) -> Branches:
        return zip(self.labels, self.children)


class Layout4(Layout16):
    """The initial layout of every inner node."""

    __slots__ = ()
    CAPACITY, LARGER = 4, Layout16


Layout = Layout16 | Layout48 | Layout256


class Node:
    """A node storing the compressed ``prefix`` after its incoming edge label and the ``values`` of the key ending here."""

    __slots__ = ("prefix", "values", "layout")

    def __init__(self, prefix: bytes, values: list, layout: Layout | None = None):
        self.prefix = prefix
        self.values = values
        self.layout = layout

    def add_child(self, label: int, child: Node) -> None:
        self.layout = (self.layout or Layout4()).with_child(label, child)

    def cut_prefix(self, length: int) -> None:
        """Split the node after ``length`` prefix bytes, moving the remaining prefix, values and children to a new child."""
        label = self.prefix[length]
        child = Node(self.prefix[length + 1 :], self.values, self.layout)
        self.prefix, self.values, self.layout = self.prefix[:length], [], None
        self.add_child(label, child)


class RadixTree:
    """A map from byte keys to lists of values. A key may be empty or a prefix of another key."""

    def __init__(self) -> None:
        self.root = Node(b"", [])

    def insert(self, key: bytes, value: Any) -> None:
        node, depth = self.root, 0
        while True:
            if not key.startswith(node.prefix, depth):
                node.cut_prefix(
                    len(
                        commonprefix(
                            [node.prefix, key[depth : depth + len(node.prefix)]]
                        )
                    )
                )
            depth += len(node.prefix)
            if depth == len(key):
                node.values.append(value)
                return
            child = node.layout and node.layout.find(key[depth])
            if not child:
                node.add_child(key[depth], Node(key[depth + 1 :], [value]))
                return
            node, depth = child, depth + 1

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, bytes, Sequence]]:
        """Yield each distinct symbol-aligned prefix in key order, for keys made of ``width``-byte symbols.

        Each item holds the prefix's symbol count, its last symbol and the values stored under that exact key. Branches
        within a symbol yield nothing, while a single compressed prefix may yield several items.
        """
        yield 0, b"", self.root.values
        stack = [(self.root, 0, b"")]
        while stack:
            node, num_symbols, pending_bytes = stack.pop()
            path = pending_bytes + node.prefix
            for end in range(width, len(path) + 1, width):
                num_symbols += 1
                yield num_symbols, path[end - width : end], (
                    node.values if end == len(path) else ()
                )
            if node.layout:
                remainder = path[len(path) - len(path) % width :]
                child_entries = [
                    (child, num_symbols, remainder + bytes([label]))
                    for label, child in node.layout.branches()
                ]
                stack += reversed(child_entries)
