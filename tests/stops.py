"""Fault injection helpers that simulate a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Callable
from typing import NoReturn

STOP_MESSAGE = "stopped by the test"


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure that terminates a job early."""


def stop(*_arguments, **_options) -> NoReturn:
    raise SimulatedJobFailure(STOP_MESSAGE)


def fail_after(func: Callable) -> Callable:
    """Return a wrapper that calls ``func`` and then raises ``SimulatedJobFailure``."""
    return lambda *args, **kwargs: stop(func(*args, **kwargs))
