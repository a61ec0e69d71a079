"""Adaptive radix trees: keys of bytes, nodes that grow with their children."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix


class Sorted:
    """Up to 16 children beside their bytes, in order."""

    __slots__ = ("keys", "nodes")

    def __init__(self) -> None:
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> Layout:
        if len(self.keys) == 16:
            return _moved(self, Indexed()).add(byte, node)
        at = bisect_left(self.keys, byte)
        self.keys.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.keys, self.nodes)


class Indexed:
    """Up to 48 children, with a table of where each byte's child is."""

    __slots__ = ("places", "nodes")

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.places[byte]
        return self.nodes[at - 1] if at else None

    def add(self, byte: int, node: Node) -> Layout:
        if len(self.nodes) == 48:
            return _moved(self, Direct()).add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.places) if at)


class Direct:
    """A place for the child of every byte."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> Layout:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


Layout = Sorted | Indexed | Direct


def _moved(old: Layout, new: Layout) -> Layout:
    for byte, node in old.items():
        new = new.add(byte, node)
    return new


class Node:
    """``path``: the bytes from the parent to here, all in one node as long as
    no key parts from them. ``first``: the first key added at or below the node.
    ``own``: the key that ends here, or -1. Keys are numbers that ``add`` was given."""

    __slots__ = ("path", "children", "first", "own")

    def __init__(self, path: bytes, key: int) -> None:
        self.path, self.first, self.own = path, key, key
        self.children: Layout = Sorted()

    def split(self, at: int) -> None:
        """End the node after ``at`` bytes and move the rest into a child."""
        lower = Node(self.path[at:], self.first)
        lower.children, lower.own = self.children, self.own
        self.path, self.own = self.path[:at], -1
        self.children = Sorted().add(lower.path[0], lower)


class RadixTree:
    def __init__(self) -> None:
        self.root: Node | None = None

    def add(self, key: bytes, number: int) -> None:
        """Add a key that is not in the tree yet."""
        if self.root is None:
            self.root = Node(key, number)
            return
        node, at = self.root, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(len(commonprefix([node.path, key[at : at + len(node.path)]])))
            at += len(node.path)
            if at == len(key):
                node.own = number
                return
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.add(key[at], Node(key[at:], number))
                return
            node = child

    def top_down(self) -> Iterator[tuple[Node, int, int]]:
        """Each node after its parent: the node, its parent's place in this order
        (-1 for the root) and the number of bytes from the root to its end."""
        open_ = [(self.root, -1, 0)] if self.root else []
        place = 0
        while open_:
            node, parent, above = open_.pop()
            depth = above + len(node.path)
            yield node, parent, depth
            open_ += [(child, place, depth) for _, child in node.children.items()]
            place += 1
