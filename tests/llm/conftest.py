import base64
from pathlib import Path

import pytest
import tiktoken

from tests.llm.samples import SPLIT_PATTERN
from tradeloom.llm.bpe import RANKS_FILE, Vocabulary
from tradeloom.llm.pretokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
