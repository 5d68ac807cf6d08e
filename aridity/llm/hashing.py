"""64-bit hashes of the words of a text, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

REACH = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a one-to-one mapping."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


# A random-looking number for each byte at each place in a word.
_PLACES = mix(mix(np.arange(1, REACH * 256 + 1, dtype=np.uint64)))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_hashes(data: bytes) -> np.ndarray:
    """A hash for each word of UTF-8 text; words end at ASCII white space.

    The hash sums a number for each byte and its place, scaled beyond each REACH bytes.
    """
    letters = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(~_SPACE[letters])
    if not len(at):
        return np.zeros(0, np.uint64)
    first = np.ones(len(at), bool)
    np.not_equal(at[1:], at[:-1] + 1, out=first[1:])
    starts = np.flatnonzero(first)
    sizes = np.diff(starts, append=len(at))
    place = np.arange(len(at)) - np.repeat(starts, sizes)
    values = _PLACES[(place & REACH - 1) << 8 | letters[at]]
    if int(sizes.max()) > REACH:
        values = values * (2 * (place // REACH) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, starts))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
