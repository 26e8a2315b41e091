"""An adaptive radix tree over byte keys: compressed paths, and nodes that grow with their children."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

#: Children up to which a node keeps its layout: sorted bytes twice, then an index, then direct slots.
SORTED, INDEXED = (4, 16), 48


class Node:
    """``path`` holds the bytes between the parent's branch byte and this node's own branches."""

    __slots__ = ("path", "value", "bytes", "kids", "room")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.bytes, self.kids, self.room = bytearray(), [], SORTED[0]

    def child(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.kids[byte]
        if self.room == INDEXED:
            slot = self.bytes[byte]
            return self.kids[slot - 1] if slot else None
        slot = self.bytes.find(byte)
        return self.kids[slot] if slot >= 0 else None

    def put(self, byte: int, kid: Node) -> None:
        """Adds or replaces the child under ``byte``."""
        if self.room in SORTED:
            slot = bisect_left(self.bytes, byte)
            if self.bytes[slot:slot + 1] == bytes([byte]):
                self.kids[slot] = kid
                return
            if len(self.kids) < self.room:
                self.bytes.insert(slot, byte)
                self.kids.insert(slot, kid)
                return
        elif self.room == 256 or self.bytes[byte] or len(self.kids) < self.room:
            if self.room == 256:
                self.kids[byte] = kid
            elif self.bytes[byte]:
                self.kids[self.bytes[byte] - 1] = kid
            else:
                self.kids.append(kid)
                self.bytes[byte] = len(self.kids)
            return
        self.grow()
        self.put(byte, kid)

    def grow(self) -> None:
        """Takes the next larger layout."""
        if self.room == SORTED[0]:
            self.room = SORTED[1]
        elif self.room == SORTED[1]:
            index = bytearray(256)
            for slot, byte in enumerate(self.bytes, 1):
                index[byte] = slot
            self.bytes, self.room = index, INDEXED
        else:
            self.kids = [self.kids[slot - 1] if slot else None for slot in self.bytes]
            self.bytes, self.room = bytearray(), 256

    def children(self) -> Iterator[tuple[int, Node]]:
        """Branch bytes and children, in the order of the bytes."""
        if self.room == 256:
            return ((byte, kid) for byte, kid in enumerate(self.kids) if kid is not None)
        if self.room == INDEXED:
            return ((byte, self.kids[slot - 1]) for byte, slot in enumerate(self.bytes) if slot)
        return zip(self.bytes, self.kids)


def insert(root: Node, key: bytes, value) -> None:
    """Stores ``value`` under ``key``. ``root`` has an empty path."""
    above, node, at = None, root, 0
    while True:
        shared = len(commonprefix([node.path, key[at:at + len(node.path)]]))
        if shared < len(node.path):  # the key leaves inside the compressed path: split it there
            upper = Node(node.path[:shared])
            upper.put(node.path[shared], node)
            node.path = node.path[shared + 1:]
            above.put(key[at - 1], upper)
            node = upper
        at += shared
        if at == len(key):
            node.value = value
            return
        kid = node.child(key[at])
        if kid is None:
            node.put(key[at], Node(key[at + 1:], value))
            return
        above, node, at = node, kid, at + 1
