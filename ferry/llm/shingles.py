"""Word hashes and word shingles of whole texts, computed on arrays of bytes.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  Hashes have 64 bits; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
# Short texts are hashed together, up to this many bytes at once.
CHUNK_BYTES = 1 << 17

_rng = np.random.Generator(np.random.PCG64(20240117))


def _odd(n: int) -> np.ndarray:
    return _rng.integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_SPACES = [0x20, *range(0x09, 0x0E)]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_BYTE = _odd(256)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[_SPACES] = 0
_PLACE = _odd(1 << 12)
_TERM = _odd(64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data``, which ends in a space."""
    word = _IS_WORD.take(data)
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    if word[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    # Every byte's place in its word: add one per byte, step back at each start.
    step = np.ones(len(data), np.int32)
    step[starts[0]] = 0
    step[starts[1:]] -= np.diff(starts).astype(np.int32)
    step[: starts[0]] = 0
    place = np.cumsum(step, dtype=np.int32)
    weight = _BYTE.take(data)
    weight *= _PLACE.take(place, mode="wrap")
    if (ends - starts).max() > len(_PLACE):
        far = np.flatnonzero(place >= len(_PLACE))
        weight[far] *= mix(place[far].astype(np.uint64) >> np.uint64(12)) | np.uint64(1)
    total = np.cumsum(weight)
    return mix(total[ends] - total[starts] + weight[starts]), starts


def word_hashes(texts) -> Iterator[np.ndarray]:
    """For each text, or its UTF-8 bytes, the hashes of its words in order; null counts as empty."""
    group, size = [], 0
    for text in texts:
        raw = text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(raw) > CHUNK_BYTES:
            yield from _hash_group(group)
            group, size = [], 0
        group.append(raw)
        size += len(raw) + 1
    if group:
        yield from _hash_group(group)


def _hash_group(group: list[bytes]) -> Iterator[np.ndarray]:
    hashes, starts = _hash_words(np.frombuffer(b" ".join(group) + b" ", dtype=np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(raw) + 1 for raw in group]))
    yield from np.split(hashes, ends[:-1])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words (at most 64)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n] * _TERM[0]
    for i in range(1, width):
        total += words[i : i + n] * _TERM[i]
    return mix(total)


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Distinct shingles in ascending order; fewer words than ``width`` make one shingle."""
    if 0 < len(words) < width:
        return mix((words * _TERM[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    found = np.sort(window_hashes(words, width))
    return found[np.diff(found, prepend=~found[:1]) != 0]
