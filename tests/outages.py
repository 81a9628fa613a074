"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from logweir.tables import Table


@contextmanager
def stopped_after(target_class: type, method_name: str, table: Table) -> Iterator[None]:
    """Inject a failure right after the given method writes to `table`, and assert that the enclosed job fails."""
    original_method = getattr(target_class, method_name)
    injected_failures = []

    def write_and_fail(self, written_table: Table, *args) -> None:
        original_method(self, written_table, *args)
        if written_table.name == table.name:
            injected_failures.append(written_table)
            raise ConnectionError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage|stopped at"
    ):
        patch.setattr(target_class, method_name, write_and_fail)
        yield
    assert injected_failures
