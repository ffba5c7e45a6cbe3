"""Hashes of words, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(20240501)
_VALUES = _rng.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
#: The same value for A-Z as for a-z.
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(4095, _BASE))])
_STEP = _LOW[-1:] * _BASE


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_blocks(texts: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, bounds of the texts in them), about ``block_bytes`` at a time.

    A longer text is a block of its own; a null is an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def _pieces(data: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end at white space, so that no word is cut."""
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield at, min(end, len(data))
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True, split_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, bounds of the texts among the words).

    Words are runs of anything but white space.  ``split_marks`` also parts runs of ASCII
    punctuation from letters and digits.  ``fold_case`` ignores the case of A-Z.
    """
    values = _FOLDED if fold_case else _VALUES
    text_start = np.zeros(len(data) + 1, bool)
    text_start[bounds] = True
    kind = (~_SPACE).astype(np.uint8)
    if split_marks:
        marks = [c for c in range(33, 127) if not chr(c).isalnum()]
        kind[marks] = 2
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _pieces(data):
        part = data[lo:hi]
        kinds = kind[part]
        begins = kinds != np.concatenate([[0], kinds[:-1]])
        begins |= text_start[lo:hi]
        begins &= kinds > 0
        at = np.flatnonzero(kinds)
        if not len(at):
            continue
        first = np.flatnonzero(begins)
        first_at = np.flatnonzero(begins[at])
        lengths = np.diff(np.append(first_at, len(at)))
        place = np.arange(len(at)) - np.repeat(first_at, lengths)
        terms = values[part[at]] * _LOW[place & 4095]
        if lengths.max() > 4096:
            blocks = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.repeat(_STEP, int(lengths.max()) >> 12))])
            terms *= blocks[place >> 12]
        hashes.append(mixed(np.add.reduceat(terms, first_at) + lengths.astype(np.uint64)))
        starts.append(first + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def joined_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : len(words) - size + 1 + k]
    return mixed(total)
