"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_HELD: list = []


def held(source: Any, make: Callable[[Any], Any]) -> Any:
    """`make(source)`, made once in each Python worker for as long as its tasks ask for the same object.

    A worker holds one such result, since stages that follow each other in the same workers would otherwise
    add up their models. The source is held too, so that no other object can take its place.
    """
    if not _HELD or _HELD[0] is not source or _HELD[1] is not make:
        _HELD.clear()  # let go of the last result before the next is made
        _HELD.extend((source, make, make(source)))
    return _HELD[2]
