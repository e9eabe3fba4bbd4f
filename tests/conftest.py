import itertools
import os
from contextlib import contextmanager

import pytest

from issueclock.session import SHARED_FOLDER_SETTING, build_session
from issueclock.sources.filesystem import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings, local_memory="6g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def stop_at_rename(monkeypatch):
    """Return a context manager that interrupts the job just before its n-th rename (zero-based).

    Every write is committed by a rename, so this can reproduce any state left by an interruption.
    """

    @contextmanager
    def interrupt_at(rename_index):
        original_move = Location.move_to
        call_counter = itertools.count()

        def move_or_raise(self, target):
            if next(call_counter) >= rename_index:
                raise InterruptedError("stopped by the test")
            original_move(self, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "move_to", move_or_raise)
            yield

    return interrupt_at
