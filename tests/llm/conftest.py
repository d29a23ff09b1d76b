import os

import pytest


@pytest.fixture(scope="session")
def corpus(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
