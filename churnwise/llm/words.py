"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space and \\t..\\r, with A-Z read as a-z.
All work is vectorised over a slice of texts, so a word costs tens of
nanoseconds instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in slices of about this many bytes, which bounds
#: the temporary arrays; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20
#: The same where words become Python objects, which take ten times their bytes.
OBJECT_SLICE_BYTES = 1 << 18

_RNG = np.random.default_rng(20240607)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more
    entry than texts). A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, starts[-1] - starts[0], starts[0]), starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about size bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(starts, starts[first] + size, "right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


class Words:
    """The words of a slice of texts, in reading order.

    data, starts, ends: the bytes and each word's place in them.
    counts: words per text.  first: index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        self.data, bounds = text_bytes(texts)
        n = len(self.data)
        inside = np.empty(n + 1, bool)
        np.logical_not(_IS_SPACE[self.data], out=inside[:n])
        inside[n] = False
        begins = inside[:n].copy()
        begins[1:] &= ~inside[: n - 1] if n else begins[1:]
        ends = inside[:n] & ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word (A-Z as a-z), equal for equal words on every
        machine. Two given words collide with a chance near 2**-64."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _power(_BASE, n), out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * _power(_INVERSE, n + 1)[self.starts])

    def owner(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
