"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from settlecast.errors import InvalidSettingError
from settlecast.sources.storage import child, delete_owned_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session that names no folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise InvalidSettingError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="settlecast-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return child(ensure_checkpoint_dir(spark), f"settlecast-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a reliable checkpoint so that repeated reads do not recompute it."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block. Use for data that can be recomputed if lost."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class Relay:
    """Store the state of an iterative computation in a scratch table replaced on each iteration.

    Only the latest table is retained, and it is deleted when the ``with`` block exits.
    """

    def __init__(self) -> None:
        self._written: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._keep_last(0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the current table with ``rows``, which may derive from it, and read them back."""
        spark = rows.sparkSession
        path = new_scratch_path(rows.sparkSession)
        rows.write.parquet(path)
        self._written.append((spark, path))
        self._keep_last(1)
        return spark.read.schema(rows.schema).parquet(path)

    def _keep_last(self, n_tables: int) -> None:
        while len(self._written) > n_tables:
            delete_owned_dir(*self._written.pop(0))
