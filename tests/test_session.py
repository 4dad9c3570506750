"""Where jobs keep their checkpoints and tables."""

from __future__ import annotations

from unittest import mock

import pytest

from tickmetrics.session import run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder
    a, b = run_dir(spark, "ingest"), run_dir(spark, "ingest")
    assert a != b and a.startswith(folder)


def test_missing_setting_is_an_error():
    session = mock.MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError):
        shared_dir(session)
