"""What Python workers hold: one model between batches, and one value of a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa


@lru_cache(maxsize=1)
def held[T](factory: Callable[..., T], *args) -> T:
    """``factory(*args)``, kept until another model is asked for.

    Spark reuses workers from stage to stage, so a worker that kept one model
    per operator would carry them all. ``held.cache_clear()`` drops the last.
    """
    return factory(*args)


def each(column: pa.Array) -> Iterator[Any]:
    """The values of a column as Python objects, made one by one, so that long texts are not held twice."""
    return (value.as_py() for value in column)
