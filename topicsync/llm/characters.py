"""Texts as arrays of character codes, for counting and scoring in numpy.

Texts are laid end to end, each after one blank, so that one vectorised pass
covers many of them. Memory stays bounded whatever the texts' lengths: a block
holds at most about ``BLOCK_CHARS`` characters, and a longer text is spread over
several blocks, cut between words, whose results its callers add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 20
BLANK = 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row numbers, texts) of about ``limit`` characters at most.

    NULL counts as the empty text. The pieces of a longer text have the same
    row number.
    """
    rows: list[int] = []
    held: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for piece in _pieces(text or "", limit):
            if held and size + len(piece) > limit:
                yield rows, held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(piece)
            size += len(piece) + 1
    if held:
        yield rows, held


def _pieces(text: str, limit: int) -> Iterator[str]:
    start = 0
    while len(text) - start > limit:
        end = text.rfind(" ", start + 1, start + limit)
        end = start + limit if end < 0 else end
        yield text[start:end]
        start = end
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def lower_letters(digits: bool = False) -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is no letter (or digit, if these count)."""
    table = np.full(0x110000, BLANK, np.uint32)
    for code in range(0x32000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
        elif digits and char.isdigit():
            table[code] = code
    return table


class Block:
    """Character codes of some texts; text ``i`` begins at the blank ``starts[i]``."""

    def __init__(self, texts: Sequence[str]):
        joined = " " + " ".join(texts) + " "
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.starts = np.cumsum(lengths) - lengths

    def letters(self) -> np.ndarray:
        return lower_letters()[self.codes]


def grams(letters: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams that lie within one word and the blanks at its two ends.

    Returns the hash in ``bits`` bits and whether it counts, by first position.
    """
    size = len(letters) - order + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    value = letters[:size].astype(np.uint64)
    for k in range(1, order):
        value *= np.uint64(1_000_003)
        value += letters[k:k + size]
    value += np.uint64(order)
    value *= _MULTIPLIER
    value ^= value >> np.uint64(32)
    value *= _MULTIPLIER
    blank = letters == BLANK
    if order <= 2:
        valid = ~blank[:size] if order == 1 else ~(blank[:size] & blank[1:1 + size])
    else:
        valid = ~blank[1:1 + size]
        for k in range(2, order - 1):
            valid &= ~blank[k:k + size]
    return (value >> np.uint64(64 - bits)).astype(np.int64), valid


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True. The first and last entry must be False."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice, from sums of position-free character hashes.

    Characters are weighted by their distance from the start of the slice, in
    steps over the slices that are long enough.
    """
    value = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    k = 0
    while len(active):
        value[active] = (value[active] + codes[starts[active] + k]) * _MULTIPLIER
        value[active] ^= value[active] >> np.uint64(29)
        k += 1
        active = active[starts[active] + k < ends[active]]
    return value
