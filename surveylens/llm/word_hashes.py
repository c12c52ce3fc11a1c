"""Words of many texts as arrays of 64-bit hashes, for the operators that compare word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold ``most_bytes`` at most, or are a single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        step = np.cumsum(sizes, dtype=np.int64) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of whole numbers over 64 bits; a one-to-one mapping."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _table(parts: bytes) -> np.ndarray:
    """What each byte counts as: 0 where it parts words, A to Z as a to z."""
    out = np.arange(256, dtype=np.uint8)
    out[0] = 255  # a character like others; no UTF-8 text holds this byte
    out[65:91] += 32
    out[np.frombuffer(parts, np.uint8)] = 0
    return out


WORDS = _table(bytes([0x20, *range(0x09, 0x0E)]))
PLAIN_WORDS = _table(bytes(c for c in range(128) if not chr(c).isalnum()))


def word_hashes(texts: pa.Array, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one more entry for the end).

    With ``WORDS``, space and tab to CR part words; with ``PLAIN_WORDS`` every ASCII character but
    letters and digits does.  A to Z count as a to z.  A null text has no word.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or edges[0] == edges[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    starts, hashes, at = [], [], 0
    while at < len(data):
        size = _PIECE
        while True:  # a piece ends where a word or a text does; a longer word makes it longer
            piece = table[data[at:at + size]]
            if at + len(piece) == len(data):
                break
            gap = np.flatnonzero(piece == 0)
            text_end = edges[np.searchsorted(edges, at + len(piece), "right") - 1] - at
            if cut := max(int(gap[-1]) + 1 if len(gap) else 0, int(text_end)):
                piece = piece[:cut]
                break
            size *= 2
        found, keys = _hash_piece(piece, edges[np.searchsorted(edges, at):np.searchsorted(edges, at + len(piece))] - at)
        starts.append(found + at)
        hashes.append(keys)
        at += len(piece)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), edges)


_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """base ** (1 ... n), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    return np.cumprod(out, out=out)


def _hash_piece(piece: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and their hashes: polynomials of their bytes, from running sums."""
    inside = np.zeros(len(piece) + 1, bool)
    inside[:-1] = piece > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(piece * _powers(_BASE, len(piece)), out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(piece))[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each place on, as long as there are so many."""
    n = len(words) - size + 1
    out = np.zeros(max(0, n), np.uint64)
    for i in range(size if n > 0 else 0):
        out = mixed(out + words[i:i + n] + np.uint64(i))
    return out
