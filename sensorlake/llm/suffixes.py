"""Sorting strings with long common prefixes: deep-shallow suffix sorting.

Multikey quicksort orders the strings by their first characters, here eight
bytes at a time, down to a shallow depth.  Groups that still agree there are
ordered by blind tries, which read one byte of a string at each branch and
compare whole strings only once for each insertion.
"""

from __future__ import annotations

import numpy as np


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of one length."""
    if a == b:
        return len(a)
    differing = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (differing.bit_length() + 7) // 8


class BlindTrie:
    """Strings of one length in order.  An inner node is ``[depth, {byte: child}]``, a leaf the strings' numbers."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | tuple = (0, [0])
        for i in range(1, len(strings)):
            self._insert(i)

    def _insert(self, i: int) -> None:
        new, node, path = self.strings[i], self.root, []
        while isinstance(node, list):  # blind: bytes between branches aren't looked at
            path.append(node)
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        old = self.strings[node[1][0]]
        depth = common_prefix(new, old)
        if depth == len(new):
            node[1].append(i)
            return
        above, below = None, self.root
        for inner in path:
            if inner[0] > depth:
                break
            above = inner
            below = inner[1].get(new[inner[0]])
        if above is not None and above[0] == depth:
            above[1][new[depth]] = (0, [i])
            return
        branch = [depth, {old[depth]: below, new[depth]: (0, [i])}]
        if above is None:
            self.root = branch
        else:
            above[1][new[above[0]]] = branch

    def ordered(self) -> tuple[list[int], list[int]]:
        """The strings' numbers in order, and each one's common prefix with the one before."""
        order: list[int] = []
        shared: list[int] = []
        stack = [(self.root, 0)]
        while stack:
            node, depth = stack.pop()
            if isinstance(node, list):
                children = sorted(node[1].items(), reverse=True)
                stack.extend((child, node[0]) for _, child in children[:-1])
                stack.append((children[-1][1], depth))
            else:
                order.extend(node[1])
                shared.extend([depth] + [len(self.strings[node[1][0]])] * (len(node[1]) - 1))
        return order, shared


def sort_strings(strings: np.ndarray, group: np.ndarray, shallow: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Order rows of bytes (``uint8``, a multiple of eight wide) within their groups.

    Returns the order and each row's common prefix with the one before it, 0 at
    the start of a group.
    """
    words = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    at = group[order]
    start = np.concatenate([[True], at[1:] != at[:-1]])
    shared = np.zeros(len(order), np.int64)
    depth = 0
    while depth < min(shallow // 8, words.shape[1]):
        label = np.cumsum(start)
        size = np.bincount(label)
        open_rows = np.flatnonzero(size[label] > 1)  # groups of one are done
        if not len(open_rows):
            return order, shared
        own = order[open_rows]
        inner = np.lexsort((words[own, depth], label[open_rows]))
        order[open_rows] = own = own[inner]
        value = words[own, depth]
        same_group = ~start[open_rows]
        split = np.zeros(len(own), bool)
        split[1:] = (value[1:] != value[:-1]) & same_group[1:]
        differing = np.flatnonzero(split)
        spread = (value[differing] ^ value[differing - 1])[:, None].astype(">u8").view(np.uint8).reshape(-1, 8)
        shared[open_rows[differing]] = depth * 8 + (spread != 0).argmax(1)
        start[open_rows[differing]] = True
        depth += 1
    edges = np.append(np.flatnonzero(start), len(order))
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            own = order[a:b]
            inner, lengths = BlindTrie([strings[i].tobytes() for i in own]).ordered()
            order[a:b] = own[inner]
            shared[a + 1 : b] = lengths[1:]
    return order, shared
