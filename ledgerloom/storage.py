"""Utilities for intermediate results and directories on the cluster's shared file system.

Existing data is never overwritten: results and intermediate tables always go to new directories.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

PARQUET_OPTIONS = {
    # Ledger tables are mostly hashes, for which light Zstandard is faster and smaller than dictionary encoding.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    # Each row group is read by one task, so tables with few files need many row groups for parallelism.
    "parquet.block.row.count.limit": 128 * 1024,
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it can be reused without recomputation.

    Unlike caching, this survives executor loss and truncates the lineage.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    This is slower to write than :func:`checkpoint`, but gives Spark accurate sizes for join planning.
    Loops need this because size estimates grow with every iteration. If ``partition_by`` is set, the
    output is partitioned by that column, so filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, "scratch")
    df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects, such as saving state, and discard the output."""
    df.write.format("noop").mode("append").save()


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance sparse output before writing, to avoid one small file per input partition."""
    return df.hint("rebalance")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    array_type = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    return spark.range(0).select(inline(lit(None).cast(array_type))).limit(0)


class SharedPath:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system Spark resolves the path to."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def make_folder(self) -> str:
        """Create this directory and return its URI, resolving any Hadoop-specific mount points and links."""
        self._files.mkdirs(self._path)
        return self._files.resolvePath(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Like :meth:`uri`, but without percent-encoding, as Spark's readers and writers expect."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def partition_numbers(self, column: str) -> list[int]:
        """Return the sorted integer values of the ``column=n`` partitions in this directory."""
        if not self.exists():
            return []
        prefix = f"{column}="
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically write a small file, which must not already exist."""
        temp_path = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self._path.toString())

    def touch(self) -> None:
        """Create an empty file if this path does not exist."""
        self._files.createNewFile(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Intended only for working directories the caller created."""
        self._files.delete(self._path, True)

    def move_to(self, path: str) -> None:
        """Rename this file or directory to ``path``, which must not already exist."""
        target = self._path_class(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"cannot move {self._path} to {path}")
