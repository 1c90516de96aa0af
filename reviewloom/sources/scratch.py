"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are materialized there once. Unlike cached data, they survive
executor loss, and the optimizer gets accurate size statistics and can prune unused columns.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reviewloom.sources.filesystem import FileSystem, join_path

# While writing a table, send small Arrow batches to Python workers, and clean up shuffle files as
# soon as the query ends instead of waiting for garbage collection.
_LOW_RESOURCE_OPTIONS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a local session, whose one machine shares every folder with itself, may go without the
    setting. It then uses the system's temporary folder, and its settings are left as they are.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch:
    """A temporary directory for intermediate data.

    It is deleted when the application exits, `close` is called or its `with` block ends.
    """

    def __init__(self, spark: SparkSession):
        self._files = FileSystem(spark)
        self.path = join_path(checkpoint_root(spark), f"reviewloom-{uuid.uuid4().hex}")
        self._files.make_session_folder(self.path)

    def new_path(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return join_path(self.path, f"{prefix}-{uuid.uuid4().hex}")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and read it back, truncating its lineage."""
        path = self.new_path("table")
        with _temporary_default_options(df.sparkSession, _LOW_RESOURCE_OPTIONS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the directory. Tables that were materialized in it can no longer be read."""
        self._files.release_session_folder(self.path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` and truncate its lineage. The data is kept until application exit."""
    return Scratch(df.sparkSession).materialize(df)


@contextmanager
def _temporary_default_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `options` that are not already set in the session config."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
