"""Groups of 64-bit fingerprints that differ in few bits, by a self-join of a binary trie."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 17  # node pairs looked at together
LEAF = 16  # fingerprint pairs of a node pair that are compared directly


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members one label, the smallest of theirs."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _split(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where the keys with this bit set begin in each node ``low:high``."""
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] >> bit & np.uint64(1)).astype(bool) | (low >= high)
        high = np.where(one & (low < high), middle, high)
        low = np.where(one, low, middle + 1)
    return low


def link(keys: np.ndarray, max_bits: int, shared: int = 0) -> np.ndarray:
    """For each of the sorted distinct ``keys``, the first one of its group.

    Keys that differ in ``max_bits`` or fewer bits are in one group, as are
    those linked through others.  Only keys whose first ``shared`` bits agree
    are compared.

    Pairs of trie nodes are followed down together, counting the bits in which
    their paths differ.  A pair is dropped when that exceeds ``max_bits``, or
    when its members are in one group already.
    """
    label = np.arange(len(keys))
    if len(keys) < 2:
        return label
    head = keys >> np.uint64(64 - shared) if shared else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.r_[True, head[1:] != head[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    real = ends - starts > 1
    starts, ends = starts[real], ends[real]
    # Columns: first node's range, second node's range, bits that differ, next bit.
    todo = [np.stack([starts, ends, starts, ends, 0 * starts, 0 * starts + 63 - shared], axis=1)]
    while todo:
        pairs = todo.pop()
        if len(pairs) > CHUNK:
            todo.append(pairs[CHUNK:])
            pairs = pairs[:CHUNK]
        change = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        a, a_end, b, b_end, bits, bit = pairs.T
        done = ((change[a] == change[a_end - 1]) & (change[b] == change[b_end - 1]) & (label[a] == label[b]))
        pairs = pairs[~done]
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= LEAF
        small |= pairs[:, 5] < 0
        a, a_end, b, b_end, *_ = pairs[small].T
        size = (a_end - a) * (b_end - b)
        of = np.repeat(np.arange(len(size)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = (b_end - b)[of]
        first, second = a[of] + place // np.maximum(width, 1), b[of] + place % np.maximum(width, 1)
        near = (np.bitwise_count(keys[first] ^ keys[second]) <= max_bits) & (first != second)
        _merge(label, first[near], second[near])
        pairs = pairs[~small]
        if not len(pairs):
            continue
        a, a_end, b, b_end, bits, bit = pairs.T
        turn = bit.astype(np.uint64)
        a_mid, b_mid = _split(keys, a, a_end, turn), _split(keys, b, b_end, turn)
        own = a == b
        children = [np.stack([a, a_mid, b, b_mid, bits, bit - 1], axis=1),
                    np.stack([a_mid, a_end, b_mid, b_end, bits, bit - 1], axis=1),
                    np.stack([a, a_mid, b_mid, b_end, bits + 1, bit - 1], axis=1),
                    np.stack([a_mid, a_end, b, b_mid, bits + 1, bit - 1], axis=1)[~own]]
        below = np.concatenate(children[::-1])
        todo.append(below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)])
    return label
