"""Simple-8b coding of ids: each 64-bit word packs as many ids as its 60 payload bits hold.

The low four bits of a word select how many equally wide ids it packs. Selector 0 is the
escape: the next word is one plain 64-bit id. Ids are coded in blocks; the header keeps the
number of ids and the first word of every block, so blocks decode on their own and together.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


SHORT = np.ceil(np.log2(np.arange(1, (1 << 16) + 1))).astype(np.uint8)


def _bits(ids: np.ndarray) -> np.ndarray:
    """Number of binary digits of each id, looked up 16 at a time."""
    out = SHORT[ids & np.uint64(0xFFFF)]
    most = int(ids.max())
    for step in (16, 32, 48):
        if most >> step:
            high = SHORT[(ids >> np.uint64(step)) & np.uint64(0xFFFF)]
            out = np.where(high, high + np.uint8(step), out)
    return out


def encode(ids: np.ndarray) -> bytes:
    """Header (number of ids, first word of every block), then the words, all little-endian."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(1, "<u8").tobytes()
    grid = np.zeros((blocks, BLOCK + COUNTS.max()), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = ids
    grid[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widest = _bits(grid)
    escaped, reach = widest[:, :BLOCK] > 60, 1
    # For every position the selector that packs most: the widest id among the next ones must fit.
    # Where a selector fits, all those that pack fewer ids fit too, so it is enough to count them.
    selectors = np.full((blocks, BLOCK), 14, np.uint8)
    for selector in range(13, 0, -1):
        while reach < COUNTS[selector]:
            step = min(reach, COUNTS[selector] - reach)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        selectors -= (widest[:, :BLOCK] <= np.uint8(WIDTHS[selector])).view(np.uint8)
    selectors[escaped] = 0
    # All blocks are walked together, each from word to word until its end.
    hops = np.zeros((blocks, BLOCK + 1), np.int64)
    hops[:, :BLOCK] = COUNTS[selectors]
    reached, hops = np.zeros(hops.shape, bool), hops.ravel()
    at = (BLOCK + 1) * np.arange(blocks)
    ends = at + BLOCK
    while (at < ends).any():
        reached.ravel()[at] = True
        at = np.minimum(at + hops[at], ends)
    starts = np.flatnonzero(reached[:, :BLOCK])
    starts = starts[starts < n]
    row, chosen = starts // BLOCK, selectors.ravel()[starts]
    place = np.cumsum(1 + (chosen == 0)) - 1 - (chosen == 0)
    words = np.zeros(len(place) + int((chosen == 0).sum()), np.uint64)
    ids, starts = grid.ravel(), starts + (grid.shape[1] - BLOCK) * row
    for selector in np.unique(chosen):
        own = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[place[own] + 1] = ids[starts[own]]
            continue
        word, first_id = np.full(len(own), selector, np.uint64), starts[own]
        for j in range(COUNTS[selector]):
            word |= ids.take(first_id + j) << np.uint64(4 + j * WIDTHS[selector])
        words[place[own]] = word
    first = place[np.searchsorted(row, np.arange(blocks))]
    return np.concatenate([[n], first]).astype("<u8").tobytes() + words.astype("<u8").tobytes()


def decode(data: bytes) -> np.ndarray:
    """All ids of one coded sequence."""
    words = np.frombuffer(data, "<u8")
    n = int(words[0])
    if not n:
        return np.zeros(0, np.uint64)
    blocks = -(-n // BLOCK)
    first, words = words[1:1 + blocks].astype(np.int64), words[1 + blocks:]
    selectors = (words & np.uint64(15)).astype(np.int64)
    # In a row of words that end in selector 0, every second one is the plain id of an escape.
    zero = np.concatenate([[False], selectors == 0])
    since = np.arange(len(zero)) - np.maximum.accumulate(np.where(zero, 0, np.arange(len(zero))))
    escape = (since % 2 == 1)[1:]
    plain = np.concatenate([[False], escape[:-1]])[:len(words)]
    counts = np.where(plain, 1, np.where(escape, 0, COUNTS[np.minimum(selectors, 14)]))
    ends = np.cumsum(counts)
    # The last word of a block may pack fillers, so each block is written to a row with room for them.
    out = np.zeros((blocks, BLOCK + COUNTS.max()), np.uint64)
    before = ends - counts
    block = np.searchsorted(first, np.arange(len(words)), "right") - 1
    before += (out.shape[1] * np.arange(blocks) - before[first])[block]
    ids = out.ravel()
    ids[before[plain]] = words[plain]
    for selector in np.unique(selectors[~plain & ~escape]):
        own = np.flatnonzero((selectors == selector) & ~plain & ~escape)
        mask, packed, at = np.uint64((1 << int(WIDTHS[selector])) - 1), words[own], before[own]
        for j in range(COUNTS[selector]):
            ids[at + j] = (packed >> np.uint64(4 + j * WIDTHS[selector])) & mask
    return out[:, :BLOCK].reshape(-1)[:n]
