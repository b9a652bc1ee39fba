"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Doc = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "salt",
    "score",
    "count",
    "label",
    "line",
    "key",
    "text_key",
    "version",
    "doc",
    "first",
    "node",
    "length",
    "removed",
    "spans",
    "start",
    "sequence_id",
    "threshold",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, alphabet: str = "aeinorst") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, blanks, unusual characters, very long text, and duplicate rows and ids."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "\n\nTwo  WORDS \n"),
        (
            6,
            "ÉCOLE école İ ß 中文 😀😀 a\N{NO-BREAK SPACE}b c\x00d e\x1cf\x85g\N{LINE SEPARATOR}h",
        ),
        (7, "12 345 ?!"),
        (8, "\n".join(generate_text(rng, 400) for _ in range(150))),
        (9, "x" * 3000),
        (10, duplicate_text),
        (10, duplicate_text),
        (10, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
        (-(2**63), generate_text(rng, 8)),
        (2**63 - 1, duplicate_text),
    ]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a two-partition DataFrame of documents, with extra columns to expose column name collisions."""
    df = create_df(spark, docs, "doc_id bigint, text string").repartition(2)
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_string_array(values: Iterable[str]) -> pa.Array:
    return pa.array(values, pa.string())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
