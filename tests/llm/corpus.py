"""Small test corpora. All words and text corruption are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 34 ?!",
    "ΟΔΟΣ İyi ſ K e\u0301 \U0001f642\u00a0no\u2003break\x1c!\x85 \0 \0",
    "没有空格的句子。" * 40,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "_key",
        "body",
        "count",
        "document",
        "label",
        "prediction",
        "rank",
        "root",
        "rows",
    ),
    *("score", "size", "text_hash", "text_id", "times", "a.b"),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(data).coalesce(3).select("*", *extra_columns)


def load_shared_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a shared test table as a list of dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def words(
    rng: random.Random, count: int, syllables: str = "ka to mi re su na lo pe di"
) -> list:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, num_sentences: int, **options: str) -> str:
    """Generate random sentences, each followed by a space or a newline."""
    return "".join(
        " ".join(words(rng, rng.randint(4, 14), **options)).capitalize()
        + rng.choice([". ", ".\n"])
        for _ in range(num_sentences)
    )
