"""Simple-8b coding: whole numbers packed into 64-bit words.

The low four bits of a word are its selector, which says how many numbers share
the other 60 bits; they lie there one after another from the low end.  Numbers
are packed in blocks, and each block fills its words exactly, so that any block
can be read on its own.  A number beyond 60 bits takes two words: an escape word
with its upper bits, then a word with the rest.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15


def _longest_fits(classes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each number the selector of the word that could start there: the
    one for most numbers that are all narrow enough and in the same block."""
    best = np.full(len(classes), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, int(classes.min()) - 1, -1):
        count = int(COUNTS[selector])
        if count > len(classes):
            break
        wide = np.zeros(len(classes) + 1, np.int32)
        np.cumsum(classes > selector, out=wide[1:])
        fits = (wide[count:] == wide[:-count]) & (left[:len(left) - count + 1] >= count)
        best[:len(fits)][fits] = selector
    return best


def pack(numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words (unsigned 64 bits) of lists of numbers that lie one after
    another, ``lengths`` numbers each, and how many words each block takes.

    Blocks hold ``BLOCK`` numbers; every list begins one, so its last may hold fewer.
    """
    numbers = numbers.astype(np.uint64, copy=False)
    if not len(numbers):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks = -(-lengths // BLOCK)
    sizes = np.full(blocks.sum(), BLOCK)
    filled = lengths > 0
    sizes[np.cumsum(blocks)[filled] - 1] -= (blocks * BLOCK - lengths)[filled]
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(numbers))
    classes = np.searchsorted(np.uint64(1) << WIDTHS.astype(np.uint64), numbers, side="right").astype(np.uint8)
    selectors = _longest_fits(classes, left.astype(np.int16))
    # Each step places the next word of every block that is not yet full.
    step, starts, at, stop = COUNTS[selectors], np.zeros(len(numbers), bool), ends - sizes, ends
    while len(at):
        starts[at] = True
        at = at + step[at]
        open_blocks = at < stop
        at, stop = at[open_blocks], stop[open_blocks]
    first = np.flatnonzero(starts)
    escaped = classes[first] == len(COUNTS)
    to = np.arange(len(first)) + np.cumsum(escaped)
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        chosen = np.flatnonzero(selectors[first] == selector)
        parts = numbers[first[chosen][:, None] + np.arange(count)] & np.uint64((1 << 60) - 1)
        shifts = (4 + width * np.arange(count)).astype(np.uint64)
        words[to[chosen]] = np.bitwise_or.reduce(parts << shifts, axis=1) | np.uint64(selector)
    words[to[escaped] - 1] = numbers[first[escaped]] >> np.uint64(60) << np.uint64(4) | np.uint64(ESCAPE)
    taken = np.add.reduceat(1 + escaped, np.searchsorted(first, ends - sizes))
    return words, taken


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers in ``words``, which may be those of any whole blocks."""
    selectors = (words & np.uint64(15)).astype(np.intp)
    counts = np.append(COUNTS, [0, 0])[selectors]
    ends = np.cumsum(counts)
    numbers = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        chosen = np.flatnonzero(selectors == selector)
        shifts = (4 + width * np.arange(count)).astype(np.uint64)
        parts = words[chosen][:, None] >> shifts & np.uint64((1 << int(width)) - 1)
        numbers[(ends[chosen] - count)[:, None] + np.arange(count)] = parts
    escapes = np.flatnonzero(selectors == ESCAPE)
    numbers[ends[escapes]] |= words[escapes] >> np.uint64(4) << np.uint64(60)
    return numbers
