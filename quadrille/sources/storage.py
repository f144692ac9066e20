"""Utilities for directories and small files on any Hadoop-compatible file system.

The library only deletes paths created by the current process. Expired paths created by other processes are
reported instead, so that the storage owner can remove them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quadrille.session import is_local, local_property

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_PROPERTY = "quadrille.scratch"
_FINISHED = "_FINISHED"
_CHECKPOINT_INTERVAL = 10
# Elements reach the JVM already serialized. Serializing them again would save no space and add a copy per read.
_RDD_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_owned_paths: set[str] = set()


@dataclass(frozen=True)
class ExpiredPaths:
    """Cleanup result: ``removed`` paths were owned by this process; ``left`` paths belong to others and remain."""

    removed: list[str]
    left: list[str]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running locally."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quadrille-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the active scratch or shared directory."""
    if output_dir:
        return output_dir
    return new_folder(
        spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
        or get_shared_folder(spark),
        "output",
    )


def new_folder(parent: str, prefix: str) -> str:
    """Generate a unique directory path and register it as owned by this process, without creating it."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_paths.add(path)
    return path


def discard(spark: SparkSession, paths: Iterable[str]) -> ExpiredPaths:
    """Delete each path if this process owns it or its parent directory, and report the paths that remain."""
    expired = ExpiredPaths([], [])
    for path in paths:
        hadoop_path = HadoopPath(spark, path)
        if path in _owned_paths or (
            path.rpartition("/")[0] in _owned_paths and not path.endswith("/..")
        ):
            hadoop_path._files.delete(hadoop_path._path, True)
            _owned_paths.discard(path)
            expired.removed.append(path)
        elif hadoop_path.exists():
            expired.left.append(path)
    return expired


@contextmanager
def scratch_run(spark: SparkSession, keep: bool = True) -> Iterator[str]:
    """Place the block's scratch tables in one directory that :func:`expire_scratch` can clean up later.

    If ``keep`` is false, the directory is deleted on exit, including the results of jobs with no output directory.
    """
    scratch_dir = new_folder(get_shared_folder(spark), "scratch")
    try:
        with local_property(spark, _SCRATCH_PROPERTY, scratch_dir):
            yield scratch_dir
    finally:
        if not keep:
            discard(spark, [scratch_dir])
        elif HadoopPath(spark, scratch_dir).exists():
            HadoopPath(spark, f"{scratch_dir}/{_FINISHED}").write_text("")


def expire_scratch(spark: SparkSession, retention: timedelta) -> ExpiredPaths:
    """Expire the scratch directories of runs that finished at least ``retention`` ago. Active runs are skipped."""
    shared_dir = get_shared_folder(spark)
    paths = [
        f"{shared_dir}/{name}"
        for name in HadoopPath(spark, shared_dir).names()
        if name.startswith("scratch-")
    ]
    markers = {path: HadoopPath(spark, f"{path}/{_FINISHED}") for path in paths}
    return discard(
        spark,
        [
            path
            for path, marker in markers.items()
            if marker.exists() and marker.age() >= retention
        ],
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for compression, column pruning and size statistics."""
    path = resolve_output_folder(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterativeRDD:
    """Context manager for a cached RDD that is updated by repeated map transformations.

    Every tenth iteration is checkpointed to truncate the lineage. Older caches and checkpoints are
    released, so storage use does not grow with the number of iterations.
    """

    def __init__(self, spark: SparkSession, first: RDD):
        get_shared_folder(spark)
        self.current = first.persist(_RDD_STORAGE_LEVEL)
        self._spark, self._number = spark, 0
        self._previous: RDD | None = None
        self._saved: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._drop_older()
        self.current.unpersist()
        discard(self._spark, self._saved)

    def advance(self, map_fn: Callable) -> None:
        """Apply ``map_fn`` to every element. An action must already have materialized the current RDD."""
        self._drop_older()
        self._previous, self.current = self.current, self.current.map(map_fn).persist(
            _RDD_STORAGE_LEVEL
        )
        self._number += 1
        if self._number % _CHECKPOINT_INTERVAL == 0:
            self.current.checkpoint()

    def _drop_older(self) -> None:
        if self._previous is None:
            return
        self._previous.unpersist()
        if checkpoint_path := self.current.getCheckpointFile():
            discard(self._spark, self._saved)
            _owned_paths.add(checkpoint_path)
            self._saved = [checkpoint_path]


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, as in Spark's own readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = self._java("hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def names(self, include_hidden: bool = False) -> list[str]:
        """List sorted entry names, skipping hidden ones by default as Spark does. Empty if the directory is missing."""
        entries = (
            self._files.listStatus(self._path)
            if self._files.isDirectory(self._path)
            else ()
        )
        if not entries:
            return []
        # Fetch the listing as a single "{PATH,PATH}" string to avoid a JVM call per entry.
        listing = self._java("commons.lang3.ArrayUtils").toString(
            self._java("hadoop.fs.FileUtil").stat2Paths(entries)
        )
        _, *names = f",{listing[1:-1]}".split(
            f",{entries[0].getPath().getParent().toString().rstrip('/')}/"
        )
        return sorted(
            name for name in names if include_hidden or not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def age(self) -> timedelta:
        mtime_ms = self._files.getFileStatus(self._path).getModificationTime()
        return datetime.now(UTC) - datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def rename(self, new_name: str) -> None:
        """Rename the path within its parent directory. Raise ``FileExistsError`` if the target exists."""
        self._move(self._path, self._sibling(new_name), replace=False)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes, replace: bool = True) -> None:
        """Write to a hidden temporary file and then rename it, so that readers never see a partial write."""
        temp_path = self._sibling(f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._move(temp_path, self._path, replace)

    def create(self, content: bytes) -> None:
        """Create a file and register it as owned by this process. The file must not already exist."""
        self.write_bytes(content, replace=False)
        _owned_paths.add(self._text)

    def _move(self, source: object, target: object, replace: bool) -> None:
        rename_enum = self._java("hadoop.fs.Options").Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        try:
            self._java("hadoop.fs.FileUtil").rename(
                self._files, source, target, options
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                raise FileExistsError(target.toString()) from None
            raise

    def _sibling(self, name: str) -> object:
        return self._java("hadoop.fs.Path")(self._path.getParent(), name)

    def _java(self, class_name: str) -> object:
        return getattr(self._spark._jvm, f"org.apache.{class_name}")
