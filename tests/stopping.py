"""Fault injection for simulating a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(
    owner, name: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) call number ``call`` to ``owner.name``, and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(owner, name, inject_failure)
        yield
