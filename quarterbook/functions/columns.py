"""A decorator that makes custom Column functions behave like Spark's built-in functions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.utils import get_active_spark_context


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a function to accept column names as well as Columns.

    Building a cleaning expression takes hundreds of JVM calls, which every job and streaming batch would repeat.
    Columns are immutable, so expressions built from column names are cached per Spark application.
    """

    @lru_cache(maxsize=32)
    def build_cached(_spark_context: object, *names: str) -> Column:
        return build(*map(col, names))

    @wraps(build)
    def wrapper(*columns: Column | str) -> Column:
        if all(isinstance(column, str) for column in columns):
            return build_cached(get_active_spark_context(), *columns)
        return build(
            *(col(column) if isinstance(column, str) else column for column in columns)
        )

    return wrapper
