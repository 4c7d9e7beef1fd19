"""Scratch space on shared storage, for results that a job reads more than once.

All data is stored under ``spark.checkpoint.dir``, so it survives executor loss.
Each application creates its own subfolder, which is deleted when the application exits. A job
can clean up its tables earlier by materialising them inside an ``intermediates`` block.
"""

import contextvars
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_ACTIONS = 16

# Writes a DataFrame under a name and returns the written table, as ``materialise`` does.
Store = Callable[[DataFrame, str], DataFrame]
T = TypeVar("T")

_local_scratch_folders: list[str] = []
_application_folders: dict[tuple[str, str], str] = {}
_block_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "block_folder", default=None
)
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = threading.Lock()


def register_local_scratch_folder(folder: str) -> None:
    """Register a fallback scratch folder for local-mode sessions with no checkpoint folder."""
    _local_scratch_folders.append(folder)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    It is required except in local mode, which falls back to the registered scratch folder, then the SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return (
            _local_scratch_folders[-1]
            if _local_scratch_folders
            else spark.conf.get("spark.sql.warehouse.dir")
        )
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            folder = f"{root}/tillroll-{uuid.uuid4().hex}"
            file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _application_folders[key] = folder
        return _application_folders[key]


def _unique_path(folder: str, label: str) -> str:
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, valid until the application exits."""
    return _unique_path(_application_folder(spark), label)


def intermediate_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, valid until the enclosing ``intermediates`` block or the application exits."""
    return _unique_path(_block_folder.get() or _application_folder(spark), label)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by ``materialise`` in this block. Job outputs are kept.

    Each intermediate table's shuffle files are cleaned up as soon as it is written.
    """
    folder = scratch_dir(spark, "intermediates")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless the session already sets it. The setting must not affect results."""
    key = (spark, setting)
    with _lock:
        is_managed = key in _setting_ref_counts or spark.conf.get(setting, None) is None
        if is_managed:
            _setting_ref_counts[key] += 1
            spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _lock:
            if is_managed:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(setting)


def _write_and_read_back(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    with (
        preferring(frame.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true")
        if _block_folder.get()
        else nullcontext()
    ):
        frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialise(
    frame: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write ``frame`` to a scratch table and return that table.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer
    an actual size to use when deciding whether to broadcast the result.
    """
    return _write_and_read_back(
        frame, intermediate_dir(frame.sparkSession, label), compression
    )


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the DataFrame returned by ``build`` and delete the intermediate tables it created."""
    path = intermediate_dir(spark, label)
    with intermediates(spark):
        return _write_and_read_back(build(), path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
