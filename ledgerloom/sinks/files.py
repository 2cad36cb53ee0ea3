"""Read and write tables as Parquet, JSON Lines or CSV with lossless round trips."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    translate,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ledgerloom.functions.json_text import NO_JSON_LIMITS
from ledgerloom.functions.times import utc_date, utc_hour
from ledgerloom.storage import PARQUET_OPTIONS, SharedPath

# "text" writes a single-column table verbatim; "log" writes each row as one human-readable line.
FORMATS = ("parquet", "json", "csv", "text", "log")
HOURLY_FOLDERS = ("chain", "block_date", "block_hour")

Writer = TypeVar("Writer", DataFrameWriter, DataStreamWriter)

_log = logging.getLogger(__name__)

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OPTIONS_BY_FORMAT = {
    "parquet": PARQUET_OPTIONS,
    "json": _TIMESTAMP_OPTIONS | NO_JSON_LIMITS,
    "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS,
}


@dataclass(frozen=True)
class FileFormat:
    """File format, partitioning and file size settings for a table.

    Attributes:
        name: One of ``FORMATS``. CSV stores nested columns as JSON strings.
        folders: Partition columns.
        rows_per_file: Maximum number of rows per file.
        bytes_per_file: Maximum file size, enforced as a row limit that assumes every row is as
            large as the table's largest row serialized as JSON.
        sorted_by: Columns to sort by, ascending, across each partition directory's files in filename order.
        options: Additional Spark writer options.
    """

    name: str = "parquet"
    folders: Sequence[str] = ()
    rows_per_file: int | None = None
    bytes_per_file: int | None = None
    sorted_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.name not in FORMATS:
            raise ValueError(
                f"unknown file format {self.name!r}; choose from {FORMATS}"
            )

    def sized_for(self, df: DataFrame) -> "FileFormat":
        """Return this format with its byte limit converted to a row limit, based on the largest row in ``df``."""
        if not self.bytes_per_file:
            return self
        max_row_bytes = (
            df.selectExpr("max(octet_length(to_json(struct(*))))").first()[0] or 0
        )
        max_rows = max(1, self.bytes_per_file // (max_row_bytes + 1))
        return replace(
            self,
            rows_per_file=min(max_rows, self.rows_per_file or max_rows),
            bytes_per_file=None,
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        self._save(df, path)
        _log.info("wrote %s", path)

    def start_stream(
        self,
        stream: DataFrame,
        path: str,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Append a stream to ``path`` with Spark's exactly-once file sink. For byte limits, see :meth:`sized_for`."""
        if self.bytes_per_file:
            raise ValueError(
                "a stream cannot be measured; call sized_for with rows like it first"
            )
        writer = self._configure(self._encoded(stream).writeStream).option(
            "checkpointLocation", checkpoint_dir
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start(path)

    def write_once(
        self,
        df: DataFrame,
        path: str,
        writer_id: str = "anyone",
        wait: Callable[[], None] = lambda: None,
    ) -> bool:
        """Write ``df`` to ``path`` atomically. Return False if this ``writer_id`` has already written it.

        Rows are staged in a hidden sibling directory that readers ignore, which is renamed once ``wait`` returns.
        """
        spark = df.sparkSession
        marker_file = f"_by-{writer_id}"
        if SharedPath(spark, path).exists():
            if SharedPath(spark, f"{path}/{marker_file}").exists():
                return False
            raise FileExistsError(
                f"{path} was written by another job, or by this one before its progress was lost"
            )
        staging_path = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
        self._save(df, staging_path)
        SharedPath(spark, f"{staging_path}/{marker_file}").touch()
        wait()
        SharedPath(spark, staging_path).move_to(path)
        _log.info("wrote %s", path)
        return True

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table written by :meth:`write`. Malformed rows raise an error instead of becoming nulls."""
        if self.name == "log":
            raise ValueError("log files are meant for people and cannot be read back")
        reader = spark.read.format(self.name).options(
            mode="FAILFAST", **_OPTIONS_BY_FORMAT.get(self.name, {})
        )
        decoded_cols = {
            column: url_decode(coalesce(column, lit("")))
            for column in self._text_folders(schema)
        }
        file_schema = schema
        if self.name == "csv":
            nested = _nested_fields(schema)
            file_schema = StructType(
                [
                    StructField(f.name, StringType()) if f in nested else f
                    for f in schema
                ]
            )
            decoded_cols |= {
                f.name: from_json(f.name, f.dataType, _OPTIONS_BY_FORMAT["json"])
                for f in nested
            }
            # Spark reads a quoted empty string as null unless nullValue is set to something else.
            reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
        df = reader.schema(file_schema).load(path)
        return (
            df.withColumns(decoded_cols).select(*schema.names)
            if decoded_cols or self.folders
            else df
        )

    def _save(self, df: DataFrame, path: str) -> None:
        self.sized_for(df)._configure(self._encoded(df).write).save(path)

    def _text_folders(self, schema: StructType) -> list[str]:
        """Return the string partition columns, which are URL-encoded to be safe on any file system."""
        return [
            column
            for column in self.folders
            if isinstance(schema[column].dataType, StringType)
        ]

    def _encoded(self, df: DataFrame) -> DataFrame:
        if self.folders:
            df = df.withColumns(
                {column: url_encode(column) for column in self._text_folders(df.schema)}
            )
        if self.sorted_by:
            df = df.orderBy(*self.folders, *self.sorted_by)
        if self.name == "csv":
            return df.withColumns(
                {
                    f.name: to_json(f.name, _TIMESTAMP_OPTIONS)
                    for f in _nested_fields(df.schema)
                }
            )
        if self.name == "log":
            return df.select(
                translate(struct("*").cast("string"), "\r\n", "  ").alias("line"),
                *self.folders,
            )
        return df

    def _configure(self, writer: Writer) -> Writer:
        writer = writer.format("text" if self.name == "log" else self.name).partitionBy(
            *self.folders
        )
        return writer.options(
            maxRecordsPerFile=self.rows_per_file or 0,
            **_OPTIONS_BY_FORMAT.get(self.name, {}),
            **self.options,
        )


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json")
CSV = FileFormat("csv")
TEXT = FileFormat("text")
# Writes (chain, block_number) rows as one block list per chain, for use as input to another job.
NUMBER_PER_LINE = FileFormat("csv", folders=["chain"], sorted_by=["block_number"])


def partition_by_block_hour(df: DataFrame, ts_ms: str = "ts") -> DataFrame:
    """Add the UTC ``block_date`` and ``block_hour`` columns and rebalance by the hourly partition columns.

    Rebalancing keeps the file count low while still splitting a skewed hour across tasks.
    """
    hourly_df = df.withColumns(
        {"block_date": expr(utc_date(ts_ms)), "block_hour": expr(utc_hour(ts_ms))}
    )
    return hourly_df.hint("rebalance", *HOURLY_FOLDERS)


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        column
        for column in schema
        if isinstance(column.dataType, ArrayType | MapType | StructType)
    ]
