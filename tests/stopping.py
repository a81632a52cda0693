"""Fault injection helpers that simulate a job crashing just before a table commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tallyhouse.storage.files import Folder


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopped_after(changes: int):
    """Allow the first ``changes`` table commits, then fail each later one after its data has been written."""
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder, name, text):
        if next(commit_counter) >= changes:
            raise SimulatedInterruption("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield


def run_with_interruptions(job, commit_limits) -> int:
    """Retry a job until it finishes, interrupting each attempt at its commit limit; return the interruption count."""
    for n_interruptions, changes in enumerate(commit_limits):
        try:
            with stopped_after(changes):
                job()
            return n_interruptions
        except (SimulatedInterruption, StreamingQueryException) as error:
            assert "stopped by the test" in str(error)
    raise AssertionError("the job never finished")
