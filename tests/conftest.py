from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from screenlens.session import local_session

    checkpoints = tempfile.mkdtemp(prefix="run-checkpoints-")
    session = local_session(cores=8, app_name="screenlens-tests", memory="6g", checkpoints=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
