"""Input table schemas and readers. Each table is a single file or a folder at `<data_dir>/<name>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.storage import SharedPath, create_empty_dataframe

_FILES_SCHEMA = "source_file string, landed_at timestamp, payload binary"
_ATTRIBUTES_SCHEMA = "tax_id string, legal_name string, modality string, state string"

SCHEMAS = {
    "ledger_lines": (
        "source_file string, line_no bigint, operator_id string, account string, description string, "
        "amount_raw string, date_raw string, landed_at timestamp"
    ),
    "registry_rows": f"row_no bigint, operator_id string, {_ATTRIBUTES_SCHEMA}",
    "registry_changes": (
        "change_id bigint, changed_at timestamp, change_kind string, operator_id string, new_operator_id string, "
        f"{_ATTRIBUTES_SCHEMA}"
    ),
    "landed_files": _FILES_SCHEMA,
    "registry_files": _FILES_SCHEMA,
    "listing_pages": "url string, fetched_at timestamp, http_status int, html string",
    "zip_downloads": "url string, fetched_at timestamp, http_status int, payload binary",
    "api_requests": (
        "request_id bigint, requested_at timestamp, route string, page_no int, page_size int, term string, "
        "search_field string, sort_order string, tax_id string"
    ),
}

INPUT_PARTS_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def list_input_parts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List an input table's Parquet part files as `INPUT_PARTS_SCHEMA` rows, without opening them."""
    listing_df = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return listing_df.selectExpr(
        "path", "length AS size_bytes", "modificationTime AS modified_at"
    )


def read_parts(parts: DataFrame, name: str) -> DataFrame:
    """Read part files listed by `list_input_parts`. Paths are collected to the driver, as in any Spark file scan."""
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in parts.select("path").collect()
    ]
    spark = parts.sparkSession
    return (
        spark.read.schema(SCHEMAS[name]).parquet(*paths)
        if paths
        else create_empty_dataframe(spark, SCHEMAS[name])
    )


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return SharedPath(spark, f"{data_dir}/{name}.parquet").exists()


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up each Parquet file added to its folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
