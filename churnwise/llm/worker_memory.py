"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Kept = TypeVar("Kept")

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], Kept]) -> Kept:
    """The object that this worker made for key.

    Spark gives a worker the tasks of many operators in turn. Only the object asked for last stays, so
    that what one operator remembers doesn't take the memory of those that follow it.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
