"""Executor-side Python for whole-file processing that Spark's built-in functions don't support."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
# Keep batches small: a worker holds several copies of each input and output batch at a time.
_BATCH_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's columns as keyword arguments and return the yielded tuples as a DataFrame.

    A value may hold an entire file, so input and output use Arrow batches of about 1 MB. Larger rows are never split.
    This sets the session's Arrow batch size for the input, unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in _iter_rows(batch)
            for result in func(**row)
        )
        for output_batch in _batch_results(results):
            yield pa.record_batch(list(zip(*output_batch)), schema=arrow_schema)
        # Release unused memory: the worker outlives the task, and Arrow would otherwise keep its buffers pooled.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Convert rows to dicts one at a time, since the session's batch size may allow thousands of files per batch."""
    column_names = batch.schema.names
    for values in zip(*batch.columns):
        yield {name: value.as_py() for name, value in zip(column_names, values)}


def _batch_results(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for result in results:
        batch.append(result)
        batch_bytes += sum(
            len(value) for value in result if isinstance(value, bytes | str)
        )
        if len(batch) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
