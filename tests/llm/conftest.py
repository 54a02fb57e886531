"""Fixtures for the corpus operator tests. TOKENIZER_DIR must point to the model directory."""

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from millrace.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def library() -> SentencePieceProcessor:
    path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return SentencePieceProcessor(model_file=str(path), add_bos=True, add_eos=True)
