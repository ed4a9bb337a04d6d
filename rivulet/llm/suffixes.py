"""Sorting the suffixes of many short strings by merging shards."""

from __future__ import annotations

import numpy as np


def shard_transform(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard of distinct strings, each ending
    with symbol 0: the rotations' places in order, and the symbol before each."""
    ends = np.cumsum(lengths)
    start = np.repeat(ends - lengths, lengths)
    size, inside = np.repeat(lengths, lengths), np.arange(len(symbols)) - start
    after = lambda step: start + (inside + step) % size
    known, rank = 7, np.zeros(len(symbols), np.int64)
    for step in range(known):
        rank = rank << 9 | symbols[after(step)]
    while True:
        order = np.argsort(rank)
        new = np.r_[0, rank[order][1:] != rank[order][:-1]]
        rank[order] = np.cumsum(new)
        if known >= lengths.max() or new.sum() == len(rank) - 1:
            return order, symbols[after(-1)][order]
        rank = rank * len(rank) + rank[after(known)]
        known *= 2


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the rotations of all shards by their first ``depth`` symbols, an
    even number.

    Only the interleaving of the shards is refined: each pass reads the
    merged transform so far, two symbols back, and deals its rows out again
    by them.  Within a shard that leads from each row to the one two symbols
    before it, which is known beforehand.  Where neighbours first differ marks
    the end of their common prefix, so after all passes every interval
    without a mark is one repeated string.  Returns the places in order and
    the interval of each.
    """
    symbols = np.concatenate([before for _, before in shards]).astype(np.uint16)
    back, done = np.empty(len(symbols), np.int32), 0
    for order, before in shards:
        back[done + np.argsort(before, kind="stable")] = np.arange(done, done + len(order))
        done += len(order)
    pairs = symbols[back] * np.uint16(256) + symbols if symbols.max() < 256 else symbols[back].astype(np.int32) * 512 + symbols
    back = back[back]
    row, interval = np.arange(len(back), dtype=np.int32), np.zeros(len(back), np.int32)
    for _ in range(depth // 2):
        read = pairs[row]
        deal = np.argsort(read, kind="stable")
        read, interval, row = read[deal], interval[deal], back[row[deal]]
        marks = (read[1:] != read[:-1]) | (interval[1:] != interval[:-1])
        np.cumsum(marks, out=interval[1:], dtype=np.int32)
        interval[0] = 0
    return np.concatenate([order for order, _ in shards])[row], interval


def first_owners(strings: list[bytes], owners: np.ndarray, length: int, shards: int = 8) -> list[np.ndarray]:
    """For each distinct string and each of its windows of ``length`` bytes,
    the smallest owner of any string that holds the same window."""
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    closing = np.zeros(len(data), bool)
    closing[ends - 1] = True
    codes = np.zeros(256, np.int64)
    codes[np.unique(data[~closing])] = np.arange(1, len(np.unique(data[~closing])) + 1)
    symbols = np.where(closing, 0, codes[data]).astype(np.uint8 if codes.max() < 256 else np.uint16)
    cuts = np.unique(np.linspace(0, len(strings), min(shards, len(strings)) + 1).astype(int))
    parts = []
    for a, b in zip(cuts, cuts[1:]):
        low = ends[a] - sizes[a]
        order, before = shard_transform(symbols[low:ends[b - 1]], sizes[a:b])
        parts.append((order + low, before))
    places, interval = merge_transforms(parts, length)
    owner = np.repeat(owners, sizes)[places]
    smallest = np.minimum.reduceat(owner, np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]]))
    first = np.empty(len(data), np.int64)
    first[places] = smallest[interval]
    return [first[end - size:end - length] for end, size in zip(ends, sizes)]
