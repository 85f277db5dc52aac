"""Fault injection for simulating an application crash at a specific step of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(target: object, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before or ``after`` ``target.method`` runs and assert the block raises it."""
    original = getattr(target, method)

    def inject_failure(*args, **kwargs) -> None:
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with mock.patch.object(target, method, inject_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
