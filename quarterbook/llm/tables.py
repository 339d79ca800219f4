"""Corpus tables. Each is stored at `<data_dir>/<name>.parquet`, as a single file or a directory of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns listed in `SCHEMAS` from a corpus table, keeping the data types stored in its files."""
    columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(columns)


def fold(num_folds: int) -> Column:
    """Assign each document a held-out evaluation fold. It depends only on `doc_id`, so any tool can reproduce it."""
    return crc32(col("doc_id").cast("string")) % num_folds
