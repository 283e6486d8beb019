import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from stationlake.llm.bpe import BytePairCodec


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """A directory containing 1,000 documents, their labels, a benchmark and conversations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request) -> tuple[BytePairCodec, Tokenizer]:
    """The same vocabulary loaded by both ``BytePairCodec`` and the reference ``tokenizers`` library."""
    return BytePairCodec.load(request.param), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
