"""Memory of Python worker processes, which outlive their tasks and share a machine with later stages."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Give the operating system back what this process no longer uses."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def releasing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function``, for ``mapInArrow`` and the like, with its memory released when a task ends."""

    def released(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            release_memory()

    return released
