"""Words of whole texts and their hashes, computed on whole Arrow batches at once.

A text is handled as its UTF-8 bytes. Each word gets a 64-bit polynomial hash
taken from one running sum over the batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2_000_000
#: Documents in a group; document numbers then fit into 12 bits.
GROUP_ROWS = 4096

_SPACE = [0x20, *range(0x09, 0x0E)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

#: Which bytes belong to words: anything but ASCII white space ...
SPACED = np.ones(256, dtype=bool)
SPACED[_SPACE] = False
#: ... or only digits, letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """``hashes``, ``starts`` and ``ends`` of all words; document ``i`` owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Kept(dict):
    """Values that each process works out for itself: they don't travel with the functions sent to tasks."""

    def __reduce__(self) -> tuple:
        return type(self), ()


_POWERS: dict[int, np.ndarray] = _Kept()


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64; those for the usual group size are kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, GROUP_BYTES), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= GROUP_BYTES:
            _POWERS[base] = known
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    found = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return found, offsets - offsets[0]


def groups(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of bounded text size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(sizes, sizes[at] + size, side="right")) - 1
            to = min(max(to, at + 1), at + GROUP_ROWS, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start:end]``; equal strings have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> Words:
    """Lower-case A-Z, cut the texts into runs of ``inside`` bytes and hash each run."""
    data = _LOWER[data]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    begins = word[1:-1] & ~word[:-2]
    stops = word[1:-1] & ~word[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = word[1:-1][cuts]
    stops[cuts - 1] = word[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(run_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def runs_of_words(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a document, and the index of each run's first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words.hashes[k : k + n]
    fits = np.ones(n, dtype=bool)
    for k in range(1, length):
        cuts = words.first[1:-1] - k
        fits[cuts[(cuts >= 0) & (cuts < n)]] = False
    at = np.flatnonzero(fits)
    return mix(total[at]), at


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct runs of ``length`` words, as sorted 52-bit hashes.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none. Returns all hashes and each document's first index.
    """
    counts = np.diff(words.first)
    hashes, at = runs_of_words(words, length)
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = np.full(len(short), 1, dtype=np.uint64)
    for k in range(length - 1):
        more = counts[short] > k
        whole[more] = whole[more] * np.uint64(_BASE) + words.hashes[words.first[short[more]] + k]
    owner = np.concatenate([owner, short]).astype(np.uint64)
    keys = (owner << np.uint64(52)) | (np.concatenate([hashes, mix(whole)]) >> np.uint64(12))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(52)) if len(counts) < GROUP_ROWS else np.append(
        np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(52)), len(keys)
    )
    return keys & np.uint64((1 << 52) - 1), first
