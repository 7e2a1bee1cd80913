import os

import pytest


@pytest.fixture(scope="session")
def documents_dir(data_root):
    return os.path.join(data_root, "sf0.001")
