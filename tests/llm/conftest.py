import os

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Return the directory containing the tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder that holds the tokenizer files.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS, clashing=True)
