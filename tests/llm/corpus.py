"""Helpers for building synthetic test documents."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya".split(),
    "bb": "sch ung ein ber ä lich ge tz".split(),
    "cc": "при вет ко да ния ст ол ы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "42 ... 7",
    "x",
    "ÉÈ é😀\x00   A-b",
    "y" * 70_000,
    "one two " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size weight score position shard root spans label entry _slice _sequence _place".split()


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Missing columns are null."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema(
        [
            (column, arrow_types[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_doc_rows(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to catch name collisions in operators."""
    return with_conflicting_columns(
        spark.createDataFrame(table("documents", rows)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
