"""Word hashes for whole columns of text, computed with numpy inside tasks.

Arrow hands a task its texts as one run of UTF-8 bytes. These helpers hash the
words of that run without creating a Python object per word. Texts are taken
in blocks of about a megabyte, cut only between words, so memory stays bounded
however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (SplitMix64)."""
    x = x ^ (x >> _WORD(30))
    x = x * _WORD(0xBF58476D1CE4E5B9)
    x ^= x >> _WORD(27)
    x *= _WORD(0x94D049BB133111EB)
    x ^= x >> _WORD(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=_WORD) * _WORD(_BASE) + _WORD(seed))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=_WORD)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSE = pow(_BASE, -1, 1 << 64)
_DOWN = _powers(_INVERSE, BLOCK_BYTES + 1)


def byte_values(separators: np.ndarray, fold_case: bool = True, seed: int = 1) -> np.ndarray:
    """A random value per byte, 0 for separators; A-Z share the values of a-z if ``fold_case``."""
    values = random_words(256, seed)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    values[separators] = 0
    return values


PLAIN = byte_values(_SPACE)
EXACT = byte_values(_SPACE, fold_case=False)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _blocks(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that end where a word ends; a longer word makes a longer range."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            whole = bounds[np.searchsorted(bounds, end, side="right") - 1]
            if whole > start:
                end = int(whole)
            else:
                gap = np.flatnonzero(separators[data[start:end]])
                end = start + int(gap[-1]) + 1 if len(gap) else _word_end(data, end, separators)
        yield start, end
        start = end


def _word_end(data: np.ndarray, at: int, separators: np.ndarray) -> int:
    while at < len(data):
        gap = np.flatnonzero(separators[data[at : at + BLOCK_BYTES]])
        if len(gap):
            return at + int(gap[0])
        at += BLOCK_BYTES
    return len(data)


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, values: np.ndarray = PLAIN, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and text of every word of the texts.

    Words also start at the bytes marked in ``breaks``. Returns the hashes, the
    words' start bytes in ``data``, and offsets into both arrays per text (one
    more than there are texts).
    """
    separators = values == 0
    hashes, starts = [], []
    text_starts = np.zeros(len(data) + 1, bool)
    text_starts[bounds] = True
    if breaks is not None:
        text_starts[:-1] |= breaks
    for low, high in _blocks(data, bounds, separators):
        block = data[low:high]
        inside = ~separators[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | text_starts[low + 1 : high]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        up, down = (_UP, _DOWN) if len(block) < len(_UP) else (_powers(_BASE, len(block)), _powers(_INVERSE, len(block)))
        hashes.append(mix(np.add.reduceat(values[block] * up[: len(block)], at) * down[at]))
        starts.append(at + low)
    if not hashes:
        return np.zeros(0, _WORD), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    start = np.concatenate(starts)
    return np.concatenate(hashes), start, np.searchsorted(start, bounds)


def prefix_hashes(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, length: int, values: np.ndarray = PLAIN) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word, of the whole word if it is shorter."""
    ends = np.repeat(bounds[1:], np.diff(np.searchsorted(starts, bounds)))
    total, inside = np.zeros(len(starts), _WORD), np.ones(len(starts), bool)
    for i in range(length):
        inside &= starts + i < ends
        byte = values[data[np.minimum(starts + i, len(data) - 1)]]
        inside &= byte != 0
        total += np.where(inside, byte * _UP[i], _WORD(0))
    return mix(total)


def rolling_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span of the bytes' values."""
    up = _UP if len(values) < len(_UP) else _powers(_BASE, len(values))
    return np.concatenate([[_WORD(0)], np.cumsum(values * up[: len(values)], dtype=_WORD)])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end (exclusive), wherever they stand."""
    down = _DOWN if len(sums) <= len(_DOWN) else _powers(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_WORD))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hash of each run of ``width`` words; fewer words form one run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, _WORD)
    for i in range(width):
        total *= _WORD(_BASE)
        total += hashes[i : len(hashes) - width + 1 + i]
    return mix(total + _WORD(width))


def slices(batch: pa.RecordBatch, column: str, size: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch whose texts hold about ``size`` bytes, at least one row each."""
    lengths = np.diff(text_bytes(batch.column(column))[1])
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if len(lengths) > start:
        yield batch.slice(start)
