"""Fixtures for the corpus operators."""

import os

import pytest
import tokenizers

from pixledger.llm.corpus import prepare_session
from pixledger.llm.queries import load_default_tokenizer


@pytest.fixture(scope="package", autouse=True)
def prepared_session(spark):
    prepare_session(spark)


@pytest.fixture(scope="package")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="package")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
