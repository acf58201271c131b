"""Fault injection for simulating a job crash at a given step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: Any, step: str, *, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure into ``owner.step`` and assert that the enclosed job fails with it.

    The failure is raised on invocation number ``call`` (1-based). If ``afterwards`` is true,
    the original step runs first.
    """
    original, calls = getattr(owner, step), []

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        calls.append(step)
        if len(calls) < call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(owner, step, inject_failure)
        yield
    assert INJECTED_FAILURE_MESSAGE in f"{exc_info.value} {exc_info.value.__cause__}"
