"""Words of a text, and 64-bit hashes of words and of runs of words.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
A-Z count as a-z.  Words are UTF-8 bytes, which one table look-up per byte and
a split produce without any regular expression.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE = bytes.maketrans(_LETTERS + _BREAKS, _LETTERS.lower() + b" " * len(_BREAKS))

SHINGLE_WORDS = 5


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; none for null."""
    return text.encode().translate(_TABLE).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: A number for each byte, and an odd base with its inverse modulo 2**64.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` from 1 on, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def hash_words(text: str | None, block: int = 1 << 20, starts: Sequence[int] = ()) -> np.ndarray:
    """A hash for each word of ``text``, equal for equal words.

    With ``starts``, each word has a row: its hash, then one of its first bytes for each of these
    lengths, 0 if no more bytes follow.

    A word's hash is a polynomial of its bytes' random numbers, the difference
    of two running sums over the text.  So all words of a block of about
    ``block`` bytes are hashed at once.
    """
    data = (text or "").encode().translate(_TABLE)
    found, start = [np.zeros((0, 1 + len(starts)) if starts else 0, np.uint64)], 0
    while start < len(data):
        end = data.find(b" ", start + block)
        end = end if end >= 0 else len(data)
        letters = np.frombuffer(data, np.uint8, end - start, start)
        inside = np.zeros(len(letters) + 2, bool)
        np.not_equal(letters, ord(" "), out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        size = 1 << len(letters).bit_length()
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_BYTES[letters] * _powers(size, _BASE)[:len(letters)], out=sums[1:])
        first, last = edges[::2], edges[1::2]
        before, factor = sums[first], _powers(size, _INVERSE)[first]
        hashes = mix((sums[last] - before) * factor)
        if starts:
            stops = np.minimum(first[:, None] + np.array(starts), last[:, None])
            begun = mix((sums[stops] - before[:, None]) * factor[:, None] + np.array(starts, np.uint64))
            hashes = np.hstack([hashes[:, None], np.where(stops < last[:, None], begun, 0)])
        found.append(hashes)
        start = end + 1
    return np.concatenate(found)


def hash_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` hashed words; of all words together if there are fewer."""
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i:i + len(runs)])
    return runs
