"""Content-defined cuts of byte texts, so that equal passages are cut alike wherever they stand.

Every window of ``width`` bytes has one anchor: the leftmost ``SEED``-byte
string in it with the smallest hash. Neighbouring windows that share an
anchor form a segment. Equal windows have equal anchors at equal offsets, so
two copies of a passage meet under the same anchor and, where their
surroundings agree too, in equal segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bytes hashed for one anchor.
SEED = 32

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Segments:
    """Segments of several texts laid end to end; all arrays have one entry per segment.

    A segment covers the windows starting at ``first`` .. ``last`` (offsets
    into the joined bytes), ``text`` numbers the text it lies in, ``anchor``
    hashes its anchor string and ``content`` all of its bytes.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed_words(joined: np.ndarray) -> np.ndarray:
    """A hash of the 8 bytes from each place on."""
    padded = np.concatenate([joined, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded.view(), shape=(len(joined), 8), strides=(1, 1))
    return _mix(np.ascontiguousarray(words).view(np.uint64).ravel() + np.uint64(_BASE))


def _contents(mixed: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the bytes from ``first`` up to ``last + width``, from running sums of mixed words that lie inside."""
    n = len(mixed)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * _powers(_BASE, n))])
    return _mix((sums[last + width - 7] - sums[first]) * _powers(_BASE_INVERSE, n)[first] + (last - first).astype(np.uint64))


def window_hashes(joined: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width``-byte windows that start at ``first``."""
    return _contents(_mixed_words(joined), first, first, width)


def segments(joined: np.ndarray, bounds: np.ndarray, width: int) -> Segments:
    """Cut texts into segments of windows that share an anchor.

    ``joined`` holds the texts' bytes end to end and ``bounds`` their n + 1
    offsets. Texts shorter than ``width`` have no window and no segment.
    """
    starts_per_text = np.maximum(np.diff(bounds) - width + 1, 0)
    if width < SEED + 8 or not starts_per_text.any():
        if width < SEED + 8:
            raise ValueError(f"width must be at least {SEED + 8} bytes")
        empty = np.zeros(0, np.int64)
        return Segments(empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    n = len(joined)
    mixed = _mixed_words(joined)
    seeds = n - SEED + 1
    hashed = mixed[:seeds].copy()
    for k in range(8, SEED, 8):
        hashed *= _MIX_A
        hashed += mixed[k : k + seeds]
    hashed = _mix(hashed)
    # The smallest (hash, offset) of each window, by doubling the span looked at.
    best = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(seeds, dtype=np.uint64)
    span, wanted = 1, width - SEED + 1
    while span < wanted:
        step = min(span, wanted - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    at = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(starts_per_text)), starts_per_text)
    where = np.arange(len(text)) + np.repeat(bounds[:-1] - (np.cumsum(starts_per_text) - starts_per_text), starts_per_text)
    at = at[where]
    new = np.empty(len(text), bool)
    new[0] = True
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(text)) - 1
    first, last = where[head], where[tail]
    return Segments(text[head], first, last, hashed[at[head]], _contents(mixed, first, last, width))
