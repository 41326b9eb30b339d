"""Intermediate results, written to the shared checkpoint directory to survive executor loss.

Data written inside a ``scratch_scope`` is deleted when the scope exits. Data written outside any
scope is retained, because a DataFrame returned to the caller may still depend on it.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from milepost.errors import StorageError

logger = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories created in the innermost active scope.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise StorageError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="milepost-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory without registering it for cleanup."""
    return f"{get_checkpoint_dir(spark)}/milepost-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once and save it as a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _scratch_folders.get([]).append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def materialize_to_parquet(
    frame: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Write the DataFrame to a scratch Parquet directory and read it back in the given session.

    Unlike a checkpoint, the result has accurate size statistics, so Spark can decide whether to
    broadcast it.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    _scratch_folders.get([]).append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, even if it raises.

    Only directories created in this scope by ``materialize`` and ``materialize_to_parquet`` are
    deleted, so concurrent jobs and outer scopes are unaffected. DataFrames backed by them become
    invalid on exit, so write or collect them inside the block.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        _delete_folders(spark, folders)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in its own ``scratch_scope``. It must return a DataFrame read from its outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def draft_folder(spark: SparkSession, stem: str) -> Iterator[str]:
    """Yield a unique path prefixed with ``stem``, and delete it if the block raises."""
    folder = f"{stem}{uuid.uuid4().hex[:12]}"
    try:
        yield folder
    except Exception:
        _delete_folders(spark, [folder])
        raise


def _delete_folders(spark: SparkSession, folders: list[str]) -> None:
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for folder in folders:
        try:
            hadoop_path = path_cls(folder)
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
        except Py4JError as error:
            # Cleanup is best effort: don't fail a completed job or mask the job's own error.
            logger.warning("could not release %s: %s", folder, error)
