import pytest

from rallylab.llm.pieces import resolve_tokenizer_path
from rallylab.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request):
    return resolve_tokenizer_path(request.param)
