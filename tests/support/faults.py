"""Fault injection for simulating a job crash at a given commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from growthledger.sources import keyed


@contextmanager
def stopping_at(table: str, version: int, committed: bool) -> Iterator[None]:
    """Inject a failure at the given version of a keyed table and assert that the block raises.

    The failure occurs just after the commit if ``committed`` is true, otherwise just before it.
    """
    original_write_commit = keyed.write_commit

    def write_commit_with_fault(spark, location, commit) -> None:
        should_fail = location.endswith(f"/{table}") and commit.version == version
        if committed or not should_fail:
            original_write_commit(spark, location, commit)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(keyed, "write_commit", write_commit_with_fault)
        yield
