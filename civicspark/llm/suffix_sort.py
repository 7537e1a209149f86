"""Deep-shallow suffix sorting, and the longest matches it shows.

Strings are sorted by multikey quicksort, eight bytes at a time, to a shallow depth. Groups that still
agree there have long common prefixes; blind tries order them with one full comparison per string.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

SHALLOW_BYTES = 32
WORD = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    if a == b:
        return n
    return n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def _byte(string: bytes, depth: int) -> int:
    return string[depth] if depth < len(string) else -1


def blind_trie_order(strings: Sequence[bytes], group: list[int]) -> list[int]:
    """Order a group by a trie whose inner nodes only know at which byte their branches differ.

    An inner node is a tuple of that depth and its branches by byte; a leaf lists equal strings.
    """
    root: tuple | list = [group[0]]
    for index in group[1:]:
        string, node = strings[index], root
        while isinstance(node, tuple):
            node = node[1].get(_byte(string, node[0])) or next(iter(node[1].values()))
        other = strings[node[0]]
        if string == other:
            node.append(index)
            continue
        shared = common_prefix(string, other)
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            parent, node = node, node[1][_byte(string, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][_byte(string, shared)] = [index]
            continue
        split = (shared, {_byte(other, shared): node, _byte(string, shared): [index]})
        if parent is None:
            root = split
        else:
            parent[1][_byte(string, parent[0])] = split
    ordered: list[int] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(child for _, child in sorted(node[1].items(), key=lambda branch: -branch[0]))
        else:
            ordered.extend(node)
    return ordered


def deep_shallow_order(strings: Sequence[bytes]) -> list[int]:
    """Indices of ``strings`` in ascending order; a prefix comes before what continues it."""
    ordered: list[int] = []
    stack: list[tuple[list[int], int | None]] = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2 or depth is None:
            ordered.extend(group)
            continue
        if depth >= SHALLOW_BYTES:
            ordered.extend(blind_trie_order(strings, group))
            continue
        words = [strings[i][depth : depth + WORD] for i in group]
        pivot = words[len(words) // 2]
        ended = len(pivot) < WORD
        stack.append(([i for i, w in zip(group, words) if w > pivot], depth))
        stack.append(([i for i, w in zip(group, words) if w == pivot], None if ended else depth + WORD))
        stack.append(([i for i, w in zip(group, words) if w < pivot], depth))
    return ordered


def longest_matches(lefts: Sequence[bytes], rights: Sequence[bytes], least: int) -> list[tuple[int, int]]:
    """For each place in a text, how far matches with the other places reach to its left and right.

    ``lefts`` are the bytes before each place, reversed, and ``rights`` those from it on. Only matches of
    at least ``least`` bytes count; (0, 0) if there is none. Places are merged in descending order of
    their common right part. A merge compares each place of the smaller set with its neighbours, by
    left part, in the larger one: any other partner agrees in less on both sides.
    """
    order = deep_shallow_order(rights)
    by_left = deep_shallow_order(lefts)
    rank = [0] * len(lefts)
    for position, index in enumerate(by_left):
        rank[index] = position
    reach_left, reach_right = [0] * len(lefts), [0] * len(lefts)
    cluster = list(range(len(order)))
    members = [[rank[index]] for index in order]

    def root(x: int) -> int:
        while cluster[x] != x:
            cluster[x] = cluster[cluster[x]]
            x = cluster[x]
        return x

    shared = [common_prefix(rights[a], rights[b]) for a, b in zip(order, order[1:])]
    for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
        right = shared[k]
        small, large = root(k), root(k + 1)
        if len(members[small]) > len(members[large]):
            small, large = large, small
        ranks = members[large]
        for r in members[small]:
            at = bisect_left(ranks, r)
            for near in ranks[max(0, at - 1) : at + 1]:
                a, b = by_left[r], by_left[near]
                left = common_prefix(lefts[a], lefts[b])
                if left + right >= least:
                    for x in (a, b):
                        reach_left[x] = max(reach_left[x], left)
                        reach_right[x] = max(reach_right[x], right)
        cluster[small] = large
        ranks += members[small]
        ranks.sort()
        members[small] = []
    return list(zip(reach_left, reach_right))
