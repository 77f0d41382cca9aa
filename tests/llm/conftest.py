import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from blocktime.llm import byte_pairs
from blocktime.llm.corpus import read_tokenizer_file
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """``EDGE_CASE_TEXTS`` plus rows with duplicate or null ids, and columns with clashing names."""
    extra_rows = [
        (4, EDGE_CASE_TEXTS[4]),
        (4, None),
        (4, "\tlesser"),
        (None, "a text without an id"),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS.items(), *extra_rows])
    return docs_df.withColumns(
        {name: lit("kept as it is") for name in CLASHING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(medium_source) -> pd.DataFrame:
    """1,000 documents indexed by ``doc_id``, with a ``quality`` label where available."""
    docs_pdf = pd.read_parquet(f"{medium_source}/documents.parquet")
    labels_pdf = pd.read_parquet(f"{medium_source}/labels.parquet")
    return docs_pdf.merge(labels_pdf, how="left").set_index("doc_id")


@pytest.fixture(scope="session")
def tokenizer() -> byte_pairs.ByteBPETokenizer:
    return byte_pairs.ByteBPETokenizer.load()


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder that returns the ``tokenizers`` library's token ids for a whole text."""
    reference_tokenizer = Tokenizer.from_buffer(
        read_tokenizer_file(None, byte_pairs.DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
