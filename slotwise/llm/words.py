"""Words of a text as the training-data operators split them."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

# The seed of Spark's xxhash64().
SEED = 42


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text, none for null.

    Space, tab, line feed, vertical tab, form feed and carriage return separate
    words, which is what ``bytes.split`` takes for blanks; every other character,
    other Unicode blanks included, belongs to a word.
    """
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word, equal to Spark's ``xxhash64(word)`` bits."""
    # Hashing a word again takes less time than looking it up among the many of a corpus.
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words, repeat(SEED))), ">u8").astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, by start position.

    Windows of doubled width are built from pairs of smaller ones, so a
    width of 35 takes six steps over the array instead of 35.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, part, size = None, 0, hashes, 1
    while True:
        if width & size:
            piece = part[done:done + n]
            total = piece if total is None else mixed(total * np.uint64(0x9E3779B97F4A7C15) + piece)
            done += size
        if done == width:
            return mixed(total)
        part = mixed(part[:-size] * np.uint64(0xD6E8FEB86659FD93) + part[size:])
        size *= 2
