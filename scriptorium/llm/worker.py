"""State that the tasks of one Python worker share."""

import sys
from collections.abc import Callable
from types import ModuleType


def shared(key: str, make: Callable[[], object]) -> object:
    """The object under ``key``, made by the first task that asks for it.

    Functions travel to workers by value, so a global of this package would
    start afresh in every task; a module entry of the worker does not.
    """
    held = vars(sys.modules.setdefault("scriptorium_worker", ModuleType("scriptorium_worker")))
    if key not in held:
        held[key] = make()
    return held[key]
