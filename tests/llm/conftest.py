import os

import pytest
from tokenizers import Tokenizer

from pullcast.llm.bpe import DEFAULT_TOKENIZER
from pullcast.operators import joins


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def without_broadcasts(configure, monkeypatch) -> None:
    """Disable broadcast joins to exercise the query plans used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
