"""Columnar text helpers: words and shingles of Arrow text columns in numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return, with A-Z lower-cased.  Words and shingles are represented by
64-bit hashes, so whole batches are handled without building Python strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 15  # small, since its tables of powers travel with every function sent to executors
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES = np.where(SEPARATOR, np.uint64(0), _BYTE_VALUES[LOWER])


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding about ``max_bytes`` of text each.

    One row is never divided, so a longer text forms a slice of its own.
    """
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and the index of each row's first word."""
    inside = ~SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each row's first word.

    Each word is a polynomial over its bytes, summed at its place in a block
    and moved back to its own start by the inverse power, so equal words get
    equal hashes wherever they stand.
    """
    starts, first = word_spans(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = int(np.searchsorted(starts, begin + _BLOCK, "right")) - 1
        if starts[-1] < begin + _BLOCK and len(data) <= begin + _BLOCK:
            to = len(starts)
        if to <= at:  # a long word, or white space after a word; only the word itself counts
            end = starts[at + 1] if at + 1 < len(starts) else len(data)
            gap = np.flatnonzero(SEPARATOR[data[begin:end]])
            end = begin + gap[0] if len(gap) else end
            pieces = [_BYTE_VALUES[data[piece:min(piece + _BLOCK, end)]] for piece in range(begin, end, _BLOCK)]
            total = np.zeros(1, np.uint64)
            for k, values in enumerate(pieces):  # pieces of a word longer than a block are chained
                total = (mix(total) if k else total) + (values * _POWERS[:len(values)]).sum(dtype=np.uint64)
            hashes[at], at = total[0], at + 1
            continue
        end = starts[to] if to < len(starts) else len(data)
        values = _BYTE_VALUES[data[begin:end]]
        values *= _POWERS[:end - begin]
        local = starts[at:to] - begin
        hashes[at:to] = np.add.reduceat(values, local) * _INVERSE_POWERS[local]
        at = to
    return mix(hashes), first


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each row's distinct word shingles as a sorted array of 64-bit hashes.

    A row with fewer than ``width`` words has its whole sequence as its one
    shingle; a row without words has none.
    """
    words, first = word_hashes(*text_buffer(column))
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * np.uint64((2 * k + 3) * _BASE % 2**64 | 1)
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(rolled[a:b - width + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif b > a:
            total = np.uint64(b - a)
            for w in words[a:b]:
                total = mix(np.array([total ^ w], np.uint64))[0]
            sets.append(np.array([total], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
