"""Fault injection that fails a job after its files are written but before they are committed."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfcast.sources.files import Journal


@contextmanager
def stops_before_commit(table: str, number: int):
    """Inject a failure just before commit ``number`` of ``table`` and expect the block to raise."""
    original_add = Journal.add

    def add_or_fail(journal, entry_number, entry):
        if (
            journal.folder.path.endswith(f"/{table}/_journal")
            and entry_number == number
        ):
            raise OSError("planned stop")
        original_add(journal, entry_number, entry)

    with patch.object(Journal, "add", add_or_fail), pytest.raises(
        Exception, match="planned stop"
    ):
        yield
