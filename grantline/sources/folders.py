"""Directory helpers and atomic writes for the cluster's file system.

Output is written to a hidden staging path and renamed on completion, so readers never see partial output
and retries cannot duplicate it. Like streaming checkpoints, this requires atomic rename support.
Committed data is never overwritten or deleted.
"""

from __future__ import annotations

import bisect
import json
import os
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantline.session import SKEW_JOIN_CONF, setting

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VERSION_PREFIX = "version-"

# Let each task keep writers open for several partitions, which avoids sorting by the partition columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_CONCAT_CAPABILITY = "fs.capability.paths.concat"

# Bytes copied per task when concatenating files. Page-aligned so that two hosts never write to the same page.
JOIN_BLOCK_BYTES = 32 * 2**20


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute_path(self) -> str:
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, with the prefix removed."""
        fs, pattern = (self / f"{prefix}*")._resolve()
        return [
            status.getPath().getName().removeprefix(prefix)
            for status in fs.globStatus(pattern) or ()
        ]

    def highest(self, prefix: str) -> int | None:
        """Return the highest number among entries named ``<prefix><number>``, or None if there are none."""
        return max(map(int, self.names(prefix)), default=None)

    def count_numbered(self, prefix: str) -> int:
        """Count the entries ``<prefix>0``, ``<prefix>1``, ... by exponential search, avoiding a directory listing."""

        def is_missing(number: int) -> bool:
            return not (self / f"{prefix}{number}").exists()

        upper_bound = next(
            2**exponent - 1 for exponent in range(63) if is_missing(2**exponent - 1)
        )
        return bisect.bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )

    def claim_number(self) -> int:
        """Reserve a unique sequence number, starting from 0, by creating an empty marker file in this folder."""
        number = self.count_numbered("taken-")
        while True:
            fs, marker = (self / f"taken-{number}")._resolve()
            if fs.createNewFile(marker):
                return number
            number += 1

    @contextmanager
    def commit(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging folder that is atomically renamed to ``name`` if the block succeeds."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        fs, source = staging._resolve()
        _, target = (self / name)._resolve()
        try:
            yield staging
            if fs.exists(target) or not fs.rename(source, target):
                raise OSError(f"cannot commit {self.path}/{name}")
        except BaseException:
            fs.delete(source, True)
            raise

    def new_version(self) -> AbstractContextManager[Folder]:
        """Like ``commit``, but commit the staged output as the next version, superseding ``current_version``."""
        return self.commit(
            f"{_VERSION_PREFIX}{(self.highest(_VERSION_PREFIX) or 0) + 1}"
        )

    def current_version(self) -> Folder:
        """Return the folder of the latest committed version."""
        version = self.highest(_VERSION_PREFIX)
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self / f"{_VERSION_PREFIX}{version}"

    def read(self, schema: StructType) -> DataFrame:
        """Read the Parquet table in this folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, rows: DataFrame, *partition_by: str) -> None:
        """Write a Parquet table to this folder, which must not already exist."""
        rows.write.partitionBy(*partition_by).parquet(self.path)

    def publish(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write the rows as a new version of this folder and return a DataFrame that reads from it."""
        with self.new_version() as staging:
            staging.write(rows, *partition_by)
        published_df = self.current_version().read(rows.schema)
        return published_df.select(*rows.columns) if partition_by else published_df


class Manifest:
    """A small JSON value that is updated atomically. Reads stay cheap regardless of the number of versions."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self, default=None):
        """Return the latest value, or ``default`` if none has been written."""
        n_versions = self.folder.count_numbered(_VERSION_PREFIX)
        if not n_versions:
            return default
        fs, path = (self.folder / f"{_VERSION_PREFIX}{n_versions - 1}")._resolve()
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write(self, value) -> None:
        with self.folder.commit(
            f"{_VERSION_PREFIX}{self.folder.count_numbered(_VERSION_PREFIX)}"
        ) as staging:
            fs, path = staging._resolve()
            with closing(fs.create(path)) as stream:
                stream.write(json.dumps(value).encode())


class MultipartFile:
    """Stages the parts of one large file in a hidden ``folder`` under ``target_dir``, deleted on context exit.

    No single process handles the whole file. On a mounted file system, tasks write in parallel at separate offsets;
    HDFS concatenates the blocks of the parts without copying them.
    """

    def __init__(self, target_dir: Folder):
        self.home = target_dir
        self.folder = target_dir / f"_parts-{uuid.uuid4().hex}"

    def __enter__(self) -> MultipartFile:
        if self.home.exists():
            raise FileExistsError(f"{self.home.path} already exists")
        return self

    def __exit__(self, *_) -> None:
        fs, path = self.folder._resolve()
        fs.delete(path, True)

    def can_join(self) -> bool:
        """Return whether the file system supports offset writes or native concat. Object stores support neither."""
        fs, path = _behind_mounts(self.home)
        return _is_local(path) or fs.hasPathCapability(path, _CONCAT_CAPABILITY)

    def names(self) -> list[str]:
        """List the non-empty part files written by Spark, in partition order."""
        fs, path = self.folder._resolve()
        names = [
            status.getPath().getName()
            for status in fs.listStatus(path)
            if status.getLen()
        ]
        return sorted(
            (name for name in names if name.startswith("part-")),
            key=lambda name: (len(name), name),
        )

    def join(self, part_names: Sequence[str]) -> None:
        """Concatenate the parts, then move the complete file to the target directory under the first part's name."""
        fs, path = _behind_mounts(self.folder)
        merged_path = path.suffix("/joined")
        sources = [path.suffix(f"/{name}") for name in part_names]
        spark = self.home.spark
        if _is_local(path):
            _copy_in_blocks(
                spark,
                [source.toUri().getPath() for source in sources],
                merged_path.toUri().getPath(),
            )
        else:
            path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            source_array = spark.sparkContext._gateway.new_array(
                path_class, len(sources)
            )
            for index, source in enumerate(sources):
                source_array[index] = source
            fs.create(merged_path).close()
            fs.concat(merged_path, source_array)
        if not fs.rename(merged_path, path.getParent().suffix(f"/{part_names[0]}")):
            raise OSError(f"cannot commit {self.home.path}/{part_names[0]}")
        fs.create(path.getParent().suffix("/_SUCCESS")).close()


def _behind_mounts(folder: Folder):
    """Resolve mount points to the underlying file system and path of a folder or its nearest existing parent."""
    fs, path = folder._resolve()
    path = fs.makeQualified(path)
    while not (path.isRoot() or fs.exists(path)):
        path = path.getParent()
    path = fs.resolvePath(path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path


def _is_local(path) -> bool:
    return path.toUri().getScheme() == "file"


def _copy_in_blocks(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate files into a new file, copying one block per task. Task retries are idempotent."""
    blocks, n_bytes = defaultdict(list), 0
    for source in sources:
        start, size = 0, os.path.getsize(source)
        while start < size:
            block_index, offset_in_block = divmod(n_bytes, JOIN_BLOCK_BYTES)
            length = min(size - start, JOIN_BLOCK_BYTES - offset_in_block)
            blocks[block_index * JOIN_BLOCK_BYTES].append((source, start, length))
            start, n_bytes = start + length, n_bytes + length
    with open(target, "xb") as target_file:
        target_file.truncate(n_bytes)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def copy_block(block: tuple[int, list[tuple[str, int, int]]]) -> None:
        offset, byte_ranges = block
        with open(target, "r+b") as target_file:
            target_file.seek(offset)
            for source, start, length in byte_ranges:
                with open(source, "rb") as source_file:
                    source_file.seek(start)
                    if target_file.write(source_file.read(length)) != length:
                        raise OSError(f"{source} ends too early")

    spark.sparkContext.parallelize(blocks.items(), len(blocks)).foreach(copy_block)


def scratch_folder(spark: SparkSession) -> Folder:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grantline-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"grantline-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return Folder(spark, output_dir) if output_dir else scratch_folder(spark)


def materialise(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute the rows once into a temporary table in the checkpoint directory, kept until the application exits.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column and
    partition pruning, and the planner selects join strategies from the table's actual size instead of an estimate.
    """
    return ScratchSpace().store(rows, *partition_by)


class ScratchSpace:
    """Manages temporary tables like those from ``materialise``, deleting them on context exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(
        self, rows: DataFrame, *partition_by: str, **options: str | int
    ) -> DataFrame:
        """Write the rows with the given Parquet options and read them back. Shuffle files are freed immediately.

        Skew join handling is enabled for the write, even if the session was not created by ``build_session``.
        """
        folder = scratch_folder(rows.sparkSession)
        fs, path = folder._resolve()
        writer_conf = _CONCURRENT_WRITERS_CONF if partition_by else {}
        try:
            with setting(
                rows.sparkSession,
                SKEW_JOIN_CONF | writer_conf | {_SHUFFLE_CLEANUP_KEY: "true"},
            ):
                rows.write.options(**options).parquet(
                    folder.path, partitionBy=partition_by or None
                )
        finally:
            fs.deleteOnExit(path)
        materialised_df = folder.read(rows.schema)
        self._folders[materialised_df] = folder
        return materialised_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete temporary tables early. DataFrames that were not returned by ``store`` are ignored."""
        for df in dfs:
            if folder := self._folders.pop(df, None):
                fs, path = folder._resolve()
                fs.delete(path, True)
                fs.cancelDeleteOnExit(path)
