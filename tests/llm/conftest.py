"""Reference tokenizer fixture for verifying the library's token ids."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rillway.llm.tokenizer import DEFAULT_FILE


@pytest.fixture(scope="session")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
