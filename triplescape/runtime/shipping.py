"""Serialization helpers for Python code that runs on executors."""

from __future__ import annotations

import inspect
import pickle
import sys
from collections.abc import Callable

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed.

    These functions may call third-party packages and other registered modules, but no other module in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PrepickledFunction:
    """A function pickled once for reuse across loop stages, since re-pickling it would cost more than a small stage."""

    def __init__(self, func: Callable) -> None:
        self._function = func
        self._pickled = cloudpickle.dumps(func)
        self.__signature__ = inspect.signature(func)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self._pickled,)
