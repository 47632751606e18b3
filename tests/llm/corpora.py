"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None, str | None]

# Names that conflict with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "line",
    "size",
    "rank",
    "start",
    "spans",
    "copies",
    "words",
    "host",
    "_salt",
    "a.b",
)

EDGE_CASE_ROWS: list[Row] = [
    (900, None, "web"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c", "web"),
    (903, "Ünï çode   😀 \x00 ΟΔΟΣ İ\x1c\x85 end", "books"),
    (904, "a row that is listed twice\nwith two lines", "web"),
    (904, "a row that is listed twice\nwith two lines", "web"),
    (None, "a text that has no id", "web"),
    (-5, "\n\n  leading and trailing space \r\n", "books"),
]


def create_documents_df(
    spark: SparkSession, rows: list[Row], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) rows, adding columns with conflicting names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def numbered(texts: list[str | None]) -> list[Row]:
    """Build rows with a single source and sequential IDs starting at 0."""
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def sorted_distinct_documents(rows: list[Row]) -> list[Row]:
    """Deduplicate rows and sort them by ID, nulls first."""
    return sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def assert_extra_columns_preserved(result: list) -> None:
    """Assert that every collected row retains the extra columns added by :func:`create_documents_df`."""
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)
