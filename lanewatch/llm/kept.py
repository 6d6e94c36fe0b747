"""What a Python worker keeps between its tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Kept = TypeVar("Kept")
_KEPT: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], Kept]) -> Kept:
    """The object ``name``, made at the first call in this process.

    Workers outlive the stage they were started for, so only one object is kept:
    asking for another one frees the memory of the last.
    """
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]
