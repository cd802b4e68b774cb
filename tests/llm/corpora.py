"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.sessions import physical_plan

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "attached_key attached_values row row_key node digest size bucket block label start end spans stop leaf tokens "
    "words lines grading grade kept due blob_id ids scores signature"
).split()

Row = tuple[int | None, str | None]


def generate_text(n_words: int, seed: object) -> str:
    """Generate random words so that texts with different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_edge_case_rows() -> list[Row]:
    """Return rows covering nulls, empty and very long text, unusual whitespace, duplicate rows and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "Ünï 😀 çödé no break \x00 nul\x1f 漢字 " * 4),
        (9007, generate_text(20_000, "long")),
        (9008, "x" * 30_000),
        (9009, generate_text(30, "twice")),
        (9009, generate_text(30, "twice")),
        (9010, generate_text(30, "first of an id")),
        (9010, generate_text(40, "second of an id")),
        (None, generate_text(25, "no id")),
        (None, None),
        (-5, generate_text(30, "negative")),
        (2**62, generate_text(30, "negative")),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source); missing values are null."""
    records = [
        dict(
            zip(DOCUMENT.names, row, strict=False),
            n_chars=row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT)).repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_sql(name: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a packaged DuckDB query against the documents in `data_dir` and any additional `tables`."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    for table_name, table in tables.items():
        connection.register(table_name, table)
    return connection.sql(
        files("grantlens.llm").joinpath("sql", f"{name}.sql").read_text("utf-8")
    ).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
