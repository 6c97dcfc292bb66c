"""Hash the words of whole Arrow string columns with a few numpy passes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Every word becomes a 64-bit hash:
a polynomial over randomly mapped bytes, read off a running sum, so no Python
string is made per word.  Texts are worked on in slices of about a megabyte,
which bounds the memory of a task however many texts an Arrow batch holds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velotrack.functions.shipping import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so nothing collides)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices holding about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


class WordHasher:
    """Hashes words; keeps the power tables between calls."""

    def __init__(self) -> None:
        lower = np.arange(256)
        lower[65:91] += 32
        self._bytes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[lower]
        self._space = np.zeros(256, bool)
        self._space[[32, 9, 10, 11, 12, 13]] = True
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        size = self._up.size
        if size >= n:
            return
        while size < n:
            size *= 2
        for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts, and per text where its words begin.

        The second array has one entry more than there are texts; a null or
        blank text has no words.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        if data is None or at[-1] == at[0]:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]]
        at = at - at[0]
        self._powers(raw.size + 1)
        inside = np.zeros(raw.size + 2, bool)
        inside[1:-1] = ~self._space[raw]
        start = inside[1:-1] & ~inside[:-2]
        stop = inside[1:-1] & ~inside[2:]
        edges = at[:-1][at[:-1] < at[1:]]
        start[edges] = inside[1:-1][edges]
        last = at[1:][at[:-1] < at[1:]] - 1
        stop[last] = inside[1:-1][last]
        starts, stops = np.flatnonzero(start), np.flatnonzero(stop)
        total = np.zeros(raw.size + 1, np.uint64)
        np.cumsum(self._bytes[raw] * self._up[: raw.size], out=total[1:])
        hashes = mix((total[stops + 1] - total[starts]) * self._down[starts])
        return hashes, np.searchsorted(starts, at)


def shingles(words: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words gives its whole sequence as one run, a text
    without words gives an empty set.
    """
    mult = np.uint64(_BASE)
    runs = words.copy()
    for k in range(1, min(size, words.size)):
        runs[:-k] = mix(runs[:-k] * mult + words[k:])
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            h = np.sort(runs[a: b - size + 1])
            keep = np.ones(h.size, bool)
            np.not_equal(h[1:], h[:-1], out=keep[1:])
            out.append(h[keep])
        elif b > a:
            h = words[a: a + 1]
            for k in range(a + 1, b):
                h = mix(h * mult + words[k: k + 1])
            out.append(h)
        else:
            out.append(words[:0])
    return out
