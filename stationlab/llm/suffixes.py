"""Merging the suffix orders of shards by refining their interleave.

A shard is a set of strings with its suffixes in sorted order and, for each,
the symbol before it: a Burrows-Wheeler transform. Shards are merged without
comparing suffixes. Starting from one shard after the other, every round
stably sorts the merged transform by its symbols, which orders the suffixes
by one more symbol; where neighbours begin to differ in a round tells their
common prefix. (J. Holt and L. McMillan, "Merging of multi-string BWTs with
applications", Bioinformatics 2014.)

Symbols may be anything that can be ranked. With the ``step``-grams of a text
as symbols and every ``step``-th one as the next, a round orders suffixes by
``step`` more bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0


@dataclass
class Shard:
    """Suffixes in sorted order: ``place`` in the text and the symbol ``before``; ends of strings come first."""

    place: np.ndarray
    before: np.ndarray
    ends: int


def sorted_shard(symbols: np.ndarray, follows: np.ndarray, step: int) -> Shard:
    """Sort the suffixes of a text in which the symbol after place p is at p + ``step``.

    ``symbols`` are ranks from 1. ``follows`` counts the symbols from each
    place to the end of its string, itself included; places with none hold no
    symbol.
    """
    n, most = len(symbols), int(follows.max(initial=0))
    padded = np.concatenate([symbols, np.zeros(step * most, symbols.dtype)])
    used = np.flatnonzero(follows)
    keys = [np.where(follows[used] > k, padded[used + k * step], END) for k in range(most)]
    order = used[np.lexsort(keys[::-1])] if most else used
    # A place is the first of its string unless the one a step before leads to it.
    earlier = np.concatenate([np.zeros(step, follows.dtype), follows])[:n]
    before = np.where(earlier == follows + 1, np.concatenate([np.zeros(step, symbols.dtype), symbols])[:n], END).astype(symbols.dtype)
    last = np.flatnonzero(follows == 1)
    return Shard(np.concatenate([np.full(len(last), -1), order]), np.concatenate([symbols[last], before[order]]), len(last))


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge shards until suffixes are ordered by ``depth`` symbols.

    Returns for every merged suffix its shard, its place there (-1 for the end
    of a string) and whether it differs from the one before it within
    ``depth`` symbols, so each run of ``False`` is a repeated interval.
    """
    before = np.concatenate([s.before for s in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.before) for s in shards])
    ends = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.ends for s in shards])
    merged, block = source, np.zeros(len(source), np.int32)
    new = np.zeros(len(source), bool)
    symbols = np.empty_like(before)
    for _ in range(depth):
        # Suffixes of one shard never change places, so its transform is read off in order.
        symbols[np.argsort(merged, kind="stable")] = before
        order = np.argsort(symbols, kind="stable")
        symbol, block = symbols[order], block[order]
        new = np.ones(len(order), bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        new[1 : len(ends)] = False
        merged = merged[order]
        merged[: len(ends)] = ends
        block = np.cumsum(new, dtype=np.int32)
    place = np.empty(len(source), np.int64)
    place[np.argsort(merged, kind="stable")] = np.concatenate([s.place for s in shards])
    return merged, place, new
