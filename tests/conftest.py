import os
import tempfile

import pytest

from boheom.session import local_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="boheom-ckpt-")
    s = local_session("boheom-tests", cores=4, shuffle_partitions=4, checkpoint_dir=checkpoints)
    yield s
    s.stop()
