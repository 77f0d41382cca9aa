"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for their own columns, and one that needs quoting.
CLASHING_COLUMNS = (
    *"row spans repeats cut count label draw rank kind digest component partner".split(),
    *"n_words n_removed kept score ids start pool chunk checksum".split(),
    "odd name.with dot",
)


def random_words(rng: Random, length: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


_BASE_TEXT = " ".join(random_words(Random(0), 60))
_LONG_TEXT = " ".join(random_words(Random(1), 200_000, 5000))

EDGE_CASE_TEXTS = {
    -(2**63): _BASE_TEXT,
    0: None,
    1: "",
    2: " \t\r\n\v\f",
    3: "one",
    4: f"  {_BASE_TEXT}\n\n",
    5: _BASE_TEXT.upper(),
    6: "ONE",
    7: "\ufeffÉcole\u00a0straße 😀 中文\x00 İ \u2028 école",
    8: "ha " * 3000,
    9: "a" * 70_000,
    10: "7" * 30_000,
    11: _LONG_TEXT,
    12: f"{_LONG_TEXT} and a new ending",
    13: "12345 --- !!!",
    2**63 - 1: f"An opening line.\n{_BASE_TEXT}\nA closing line.",
}


def make_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect columns into a dict keyed by ``doc_id``, which must be unique.

    Values are tuples unless only one column is selected.
    """
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
    assert len(result) == len(rows)
    return result
