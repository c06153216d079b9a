import pytest
from tokenizers import Tokenizer

from tests.support import collect_records
from tidegust.llm.encoding import Encoder, resolve_tokenizer_path
from tidegust.llm.queries import BYTE_VOCABULARY
from tidegust.sources.tables import TableFolder


@pytest.fixture(scope="session")
def encoder():
    return Encoder(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text directly with the tokenizer and appends the EOS id."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return TableFolder(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_texts(sample):
    return {
        row["doc_id"]: row["text"]
        for row in collect_records(sample["documents"].orderBy("doc_id"))
    }
