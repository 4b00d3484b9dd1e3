"""Word shingles as hashed sets, and their circulant MinHash signatures.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  These
helpers work on one text at a time inside a task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np
import xxhash

_MULTIPLIER = 0x9E3779B97F4A7C15
_CACHED_WORDS = 500_000
_SIGNATURE_BLOCK = 4096


class WordHashes(dict):
    """64-bit hashes of words, each computed once; forgets all when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lowered_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for a null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of a text, for callers that meet most words once; equal to those of ``WordHashes``."""
    return _hashes(lowered_words(text))


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    # Digests are big-endian; joining them is quicker than making a Python integer of each.
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


def word_hashes_from(words: list[bytes], starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size`` words from each start on, each word once and in order, and where the starts are among them.

    Words that no start reaches are not hashed.
    """
    bounds = np.zeros(len(words) + 1, np.int64)
    bounds[starts] += 1
    bounds[starts + size] -= 1
    reached = np.cumsum(bounds[:-1]) > 0
    wanted = itertools.compress(words, reached.tobytes())
    return _hashes(wanted), (np.cumsum(reached) - 1)[starts]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive word hashes; one for all of them if there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[i : i + len(out)]
    return out ^ (out >> np.uint64(29))


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def scattered(shingles: np.ndarray) -> np.ndarray:
    """The first permutation: shingles as 32-bit integers without any order."""
    return _permuted((shingles ^ (shingles >> np.uint64(32))).astype(np.uint32) ^ np.uint32(0x5BD1E995))


def circulant_minhash(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """``coordinates`` MinHash values of a set from two permutations.

    The first permutation scatters the shingles over the 32-bit integers once.
    The second, shifted by one place for each further coordinate, gives all the
    hash functions.  Memory stays bounded for sets of any size.
    """
    first = scattered(shingles)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), _SIGNATURE_BLOCK):
        np.minimum(least, _permuted(first[None, at : at + _SIGNATURE_BLOCK] + shifts).min(axis=1), out=least)
    return least


def circulant_minhashes(sets: np.ndarray, coordinates: int) -> np.ndarray:
    """The same for many sets of equal size, one in each row."""
    first = scattered(sets)
    return np.stack([_permuted(first + np.uint32(shift)).min(axis=1) for shift in range(coordinates)], axis=1)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` coordinates along the last axis; each band has keys of its own."""
    bands = signature.reshape(*signature.shape[:-1], signature.shape[-1] // rows, rows).astype(np.uint64)
    keys = np.arange(1, bands.shape[-2] + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER) + np.zeros(bands.shape[:-1], np.uint64)
    for i in range(rows):
        keys = (keys ^ bands[..., i]) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)
