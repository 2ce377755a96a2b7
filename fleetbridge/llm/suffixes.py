"""Order suffixes of byte texts by deep-shallow sorting.

Multikey quicksort orders the suffixes by eight bytes at a time, each step only
within groups that are still tied, down to a shallow depth. What is tied there
shares a long prefix, which comparing on would read again and again. Blind
tries order these groups: a trie that keeps only the positions where suffixes
part needs one full comparison for each suffix.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 40


class BlindTrie:
    """Byte strings in order; equal strings share a leaf."""

    def __init__(self):
        self.root = None

    def add(self, text: bytes, item: int) -> None:
        if self.root is None:
            self.root = (text, [item])
            return
        node = self.root
        while isinstance(node[1], dict):  # go by the bytes at the branches alone
            depth, children = node
            node = children.get(text[depth]) or next(iter(children.values()))
        other = node[0]
        if other == text:
            node[1].append(item)
            return
        parted = next(k for k, (a, b) in enumerate(zip(text, other, strict=True)) if a != b)
        above, node = None, self.root
        while isinstance(node[1], dict) and node[0] < parted:
            above, node = node, node[1][text[node[0]]]
        leaf = (text, [item])
        if isinstance(node[1], dict) and node[0] == parted:
            node[1][text[parted]] = leaf
            return
        branch = (parted, {text[parted]: leaf, other[parted]: node})
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch

    def leaves(self) -> list[list[int]]:
        out, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node[1], dict):
                open_nodes.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            else:
                out.append(node[1])
        return out


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes that are given as a matrix of bytes, cut at some depth.

    Returns the order, as row numbers, and for each place in it the first
    place with an equal suffix.
    """
    n, depth = suffixes.shape
    words = np.pad(suffixes, ((0, 0), (0, -depth % 8))).view(">u8").astype(np.uint64)
    order, head, tied = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    for word_of in words.T[:SHALLOW // 8]:
        word, group = word_of[order[tied]], head[tied]
        ranks = np.lexsort((word, group))
        order[tied], word = order[tied][ranks], word[ranks]
        new = np.ones(len(tied), bool)
        new[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        head[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return order, head
    # Groups that are equal to the full depth are in order; blind tries are for the others.
    deep = words[:, SHALLOW // 8:]
    differ = (deep[order[tied]] != deep[order[head[tied]]]).any(axis=1)
    members = tied[np.isin(head[tied], np.unique(head[tied][differ]))]
    groups = np.split(members, np.nonzero(np.diff(head[members]))[0] + 1) if len(members) else []
    for group in groups:
        trie, place = BlindTrie(), int(group[0])
        for item in order[group].tolist():
            trie.add(suffixes[item].tobytes(), item)
        for leaf in trie.leaves():
            order[place:place + len(leaf)], head[place:place + len(leaf)] = leaf, place
            place += len(leaf)
    return order, head
