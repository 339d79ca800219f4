"""Path utilities and materialization of intermediate results on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.core.concurrency import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SharedPath:
    """A Hadoop FileSystem path wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def entries(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it doesn't exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def create_empty_file(self) -> None:
        """Create the file, failing if it exists."""
        self._file_system.create(self._path, False).close()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Recursively delete this directory. The library only calls this on directories created by the current run."""
        self._file_system.delete(self._path, True)


class _ScratchFolder(SharedPath):
    """A temporary directory with a unique random name."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"{shared_root(spark)}/quarterbook-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self._name)

    def hold(self, rows: DataFrame) -> DataFrame:
        try:
            rows.write.parquet(self._name)
        finally:
            self._file_system.deleteOnExit(self._path)
        return self._spark.read.schema(rows.schema).parquet(self._name)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._path)


def shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/quarterbook-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to shared storage and read it back. The files are deleted on application exit.

    Unlike caching, this survives executor loss, truncates lineage and gives the optimizer accurate size statistics.
    """
    return _ScratchFolder(rows.sparkSession).hold(rows)


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits so streams don't accumulate a copy per batch."""
    scratch_dir = _ScratchFolder(rows.sparkSession)
    try:
        yield scratch_dir.hold(rows)
    finally:
        scratch_dir.remove()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose files are deleted when the block exits, for jobs with many heavy steps.

    A materialized step no longer needs its shuffle files, so within the block Spark deletes them immediately instead
    of waiting for garbage collection. This limits shuffle disk usage to one step rather than the whole job.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set,
            _SHUFFLE_CLEANUP_SETTING,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        yield lambda rows: stack.enter_context(materialized(rows))


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)
