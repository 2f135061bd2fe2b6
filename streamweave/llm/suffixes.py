"""Sort the suffixes of a text in two stages and compare neighbours."""

from __future__ import annotations

import numpy as np

from streamweave.llm.texts import PrefixHash


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The `wanted` positions, and few others, by the `depth` bytes that follow each.

    Only suffixes smaller than their successor are sorted directly. The others follow by
    going through the buckets of first bytes in rising order: if a suffix stands in its
    place and the byte before it makes a greater suffix, that one is next in the bucket
    of this byte. Suffixes with equal bytes up to `depth` stand together.
    """
    step = np.diff(data.astype(np.int16), append=-1)
    last = np.flatnonzero(step)  # a run of equal bytes goes the way of its last one
    rises = np.repeat(step[last] > 0, np.diff(last, prepend=-1))
    ends = np.append(np.flatnonzero(rises), len(data) - 1)
    needed = np.zeros(len(data) + 1, np.int64)  # up to the next suffix that is sorted directly
    places = np.flatnonzero(wanted)
    np.add.at(needed, places, 1)
    np.add.at(needed, ends[np.searchsorted(ends, places)] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0
    raw = data.tobytes()
    direct = np.array(sorted(np.flatnonzero(needed & rises).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    direct = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(data) and needed[-1] and not rises[-1]:
        induced[data[-1]].append(np.array([len(data) - 1]))  # its successor is the end
    order = []
    for byte in range(256):
        queue = np.concatenate([np.zeros(0, np.int64), *induced[byte]])
        bucket = []
        while len(queue):
            bucket.append(queue)
            before = queue[queue > 0] - 1
            queue = before[(data[before] == byte) & needed[before]]
        bucket = np.concatenate([*bucket, direct[byte]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & needed[before]]
        before = before[np.argsort(data[before], kind="stable")]
        heads = np.flatnonzero(np.diff(data[before].astype(np.int16), prepend=-1))
        for part in np.split(before, heads[1:]) if len(heads) else ():
            induced[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to `most`, that each suffix of `order` has in common with the next one.

    Every position must have `most` bytes after it.
    """
    hashes, a, b = PrefixHash(data), order[:-1], order[1:]
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low
