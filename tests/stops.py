"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from cabledger.sources.tables import MonthlyTable
from tests.rows import list_data_files


class Stopped(Exception):
    pass


@contextmanager
def stopped_at(owner, step, damage=lambda *args, **kwargs: None, after_calls=0):
    """Patch ``step`` on a class or module to run ``damage`` and raise; expect the block to fail."""
    original = getattr(owner, step)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) < after_calls:
            return original(*args, **kwargs)
        damage(*args, **kwargs)
        raise Stopped("stopped on purpose")

    with patch.object(owner, step, inject_failure):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def interrupt_partition_swap(partition):
    """Fail a rewrite after a partition's old files are deleted but before new ones are moved in."""

    def delete_partition_files(table, *_):
        for file in list_data_files(table, partition):
            file.unlink()

    return stopped_at(MonthlyTable, "_swap_in", delete_partition_files)
