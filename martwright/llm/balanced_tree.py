"""An ordered set implemented as a treap, a binary search tree balanced by random priorities."""

from __future__ import annotations

from dataclasses import dataclass
from random import Random


@dataclass(slots=True)
class _Node:
    key: tuple
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class BalancedTree:
    """An ordered set of distinct tuples, with insertion and removal in expected O(log n) time."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = Random(0)

    def add(self, key: tuple) -> None:
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._random.random())), right)

    def pop_ceiling(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= `lower_bound`, or None if there is no such key."""
        node, ceiling = self._root, None
        while node:
            node, ceiling = (
                (node.right, ceiling)
                if node.key < lower_bound
                else (node.left, node.key)
            )
        if ceiling is not None:
            self._root = _remove_key(self._root, ceiling)
        return ceiling

    def pop_greatest(self) -> tuple:
        node = self._root
        while node.right:
            node = node.right
        return self.pop_ceiling(node.key)


def _split(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    """Split a tree into one subtree with keys < `key` and one with keys >= `key`."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def _remove_key(node: _Node, key: tuple) -> _Node | None:
    if key == node.key:
        return _merge(node.left, node.right)
    if key < node.key:
        node.left = _remove_key(node.left, key)
    else:
        node.right = _remove_key(node.right, key)
    return node
