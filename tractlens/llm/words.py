"""Hashes of the words and word sequences of many texts, as flat arrays.

Words are runs of bytes that are no separators. Each gets a 64-bit hash from
one prefix sum over the bytes of all texts, so no Python code runs per word.
Long texts are worked through in pieces that end at a separator, which
bounds the memory of a batch by the piece size, not by the longest text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: every ASCII character that is neither a letter nor a digit
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(29))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(32))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    return np.concatenate(([_U(1)], np.cumprod(np.full(n, base, _U), dtype=_U)))


@lru_cache(maxsize=8)
def _byte_values(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    if lower:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return mix((codes + 1).astype(_U) * _U(_BASE)), np.isin(np.arange(256), list(separators))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins and ends in
    them; a null counts as an empty text."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts) \
        .fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(bounds) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _pieces(data: np.ndarray, bounds: np.ndarray, is_sep: np.ndarray):
    """Cut the bytes where no word is cut, about every ``PIECE`` bytes."""
    at, total = 0, len(data)
    while at < total:
        end = min(at + PIECE, total)
        if end < total:
            edge = bounds[np.searchsorted(bounds, end, "right") - 1]
            seps = np.flatnonzero(is_sep[data[max(at, end - 4096):end]])
            cut = max(edge, max(at, end - 4096) + seps[-1] + 1 if len(seps) else 0)
            while cut <= at:  # one word longer than a piece
                seps = np.flatnonzero(is_sep[data[end:end + PIECE]])
                edge = bounds[np.searchsorted(bounds, end, "right")]
                cut = min(edge, end + seps[0] if len(seps) else total)
                if not len(seps) and edge > end + PIECE:
                    cut, end = at, end + PIECE
            end = cut
        yield at, int(end)
        at = int(end)


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and the index of the first
    word of each text (with one entry more than texts)."""
    value, is_sep = _byte_values(separators, lower)
    hashes, starts, ends = [np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in _pieces(data, bounds, is_sep):
        part = data[lo:hi]
        inside = ~is_sep[part]
        cut = np.zeros(len(part) + 1, bool)
        first, last = np.searchsorted(bounds, [lo, hi + 1])
        cut[bounds[first:last] - lo] = True
        cut[0] = cut[-1] = True
        s = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
        e = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        size = max(PIECE, 1 << int(len(part)).bit_length())
        sums = np.concatenate(([_U(0)], np.cumsum(value[part] * _powers(size, _BASE)[:len(part)],
                                                  dtype=_U)))
        back = _powers(size, pow(_BASE, -1, 1 << 64))
        hashes.append(mix((sums[e] - sums[s]) * back[s] + (e - s).astype(_U)))
        starts.append(s + lo)
        ends.append(e + lo)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, bounds)


def sequence_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash of the ``length`` words from each word on, without regard to
    where texts end (``length - 1`` fewer than words)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, _U)
    factor = _U(mix(np.array([seed], _U))[0] | _U(1))
    total = words[:n].copy()
    for k in range(1, length):
        total = total * factor + words[k:k + n]
    return mix(total + _U(length))


def shingles(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of ``length`` words of each text, as hashes and the
    index of their text. A text of fewer words has its whole sequence as
    its only shingle; one without words has none."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    seq = sequence_hashes(words, length)
    whole = np.arange(len(seq)) + length <= first[1:][text[:len(seq)]]
    hashes, owners = [seq[whole]], [text[:len(seq)][whole]]
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            total = words[first[:-1][short]]
            for k in range(1, n):
                total = total * _U(_BASE) + words[first[:-1][short] + k]
            hashes.append(mix(total ^ _U(n)))
            owners.append(short)
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(words: np.ndarray, first: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in rising order, back to back, and
    the index of each text's first one."""
    hashes, owners = shingles(words, first, length)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(first)))


def slices(batch: pa.RecordBatch, column: str, size: int = 2 * PIECE):
    """Cut a batch into runs of rows whose texts take about ``size`` bytes."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
