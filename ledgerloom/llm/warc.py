"""Web archives as a table of chunks, so that no row or buffer has to hold an entire record.

A record consists of the rows sharing a ``record_id``, numbered from 0 by ``chunk_number``. Each row holds part
of the payload in ``data``, plus the cumulative ``payload_bytes`` and ``payload_digest`` (SHA-256). The last row
therefore describes the full payload, and is the only one with the record's ``headers`` and ``http_head``.

Both pages and archives can be converted to a chunk table, which can in turn be written as archives. Tasks access
archives through PyArrow file systems, so the folder must be on storage that every executor can open by URI.
Mount tables in the session's Hadoop configuration are resolved first.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain, count, groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.sql import literal, project, struct_of
from ledgerloom.llm.batches import SLICE_BYTES, batch_by_weight, iter_rows
from ledgerloom.llm.corpus import quoted, store, encode_utf8
from ledgerloom.llm.warc_format import (
    RECORD_END,
    REVISIT_PROFILE,
    MalformedArchive,
    read_chunks_with_digest,
    build_record_header,
    records,
    encode_target_uri,
)
from ledgerloom.storage import SharedPath

CHUNK_BYTES = 1 << 16

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
    }
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID = "try_cast(headers['WARC-Page-ID'] AS bigint)"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
# Approximate size of a row, excluding its data.
_ROW_BYTES = 1000


class _Chunk(NamedTuple):
    record_id: str
    chunk_number: int
    data: bytes | None
    payload_bytes: int
    payload_digest: str
    headers: list[tuple[str, str]] | None = None
    http_head: bytes | None = None


def chunk_pages(
    pages: DataFrame,
    *,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return a materialized ``CHUNK_SCHEMA`` table with one response record per input row.

    ``captured_at`` defaults to now. The payload is the UTF-8 encoded HTML; null or empty HTML yields a single
    empty chunk. A non-null page ID is written to the ``WARC-Page-ID`` header, and a null URL becomes
    ``about:blank``. Duplicate rows each get their own record, and other columns are dropped.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def iter_response_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            for (page_id, url), html in zip(
                iter_rows([batch.select([0, 1])]), batch[2], strict=True
            ):
                headers = {
                    "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                    "WARC-Type": "response",
                    "WARC-Date": warc_date,
                    "WARC-Target-URI": encode_target_uri(url),
                    "Content-Type": "application/http; msgtype=response",
                } | ({} if page_id is None else {"WARC-Page-ID": str(page_id)})
                payload = html.as_buffer()
                chunks = read_chunks_with_digest(
                    pa.BufferReader(payload), len(payload), chunk_bytes
                )
                yield from _iter_record_chunks(
                    headers, _HTTP_HEADER_TEMPLATE % len(payload), len(payload), chunks
                )

    columns = (
        col(quoted(id_column)).cast("bigint"),
        make_valid_utf8(quoted(url_column)),
        encode_utf8(quoted(html_column)),
    )
    # Record IDs are random, so materialize the result to generate them only once.
    return store(
        _build_chunk_table(
            pages.select(*columns).toDF("id", "url", "html"), iter_response_chunks
        )
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 6,
    waves: int = 2,
) -> DataFrame:
    """Write a materialized ``CHUNK_SCHEMA`` table as ``.warc.gz`` files in a new folder.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest
    page ID keeps its payload and the others become revisit records. Null page IDs sort last, and record IDs break
    ties. Each record is a separate gzip member, and a file is closed once it reaches ``file_bytes``. Files get
    their final names only when complete, and a retried task writes the same files.

    Records are written in ``waves`` passes. Each rescans the table and releases its shuffle data before the
    next starts, so executor disks hold only one wave's payloads at a time.

    Returns a manifest of the written files (path, records).
    """
    if waves < 1:
        raise ValueError("waves must be at least 1")
    target = SharedPath(chunks.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} is in use")
    uri = target.make_folder()

    def write_partition(
        batches: Iterable[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        pending = (
            rows
            for _, rows in groupby(
                map(_Chunk._make, iter_rows(batches)), lambda row: row.record_id
            )
        )
        for file_index, first_record in zip(count(), pending, strict=False):
            name = f"part-{wave:02d}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
            record_count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as output:
                for rows in chain([first_record], pending):
                    _write_record(output, rows, compression_level)
                    record_count += 1
                    if output.tell() >= file_bytes:
                        break
            if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
                fs.move(temp_path, f"{root}/{name}")
            else:
                fs.delete_file(temp_path)
            yield pa.record_batch(
                {"path": [f"{uri}/{name}"], "records": [record_count]}
            )

    # A record's length and digest precede its payload, so its last row's metadata sorts first as chunk -1.
    header_rows = _mark_revisits(
        chunks.where("headers IS NOT NULL").drop("data"), min_revisit_bytes
    )
    payload_rows = chunks.select("record_id", "chunk_number", "data")
    rows = header_rows.withColumn("chunk_number", lit(-1)).unionByName(
        payload_rows, allowMissingColumns=True
    )
    manifests = []
    for wave in range(waves):
        wave_rows = rows.where(pmod(xxhash64("record_id"), lit(waves)) == wave).select(
            *CHUNK_SCHEMA.names
        )
        ordered = wave_rows.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_number"
        )
        manifests.append(
            store(
                ordered.mapInArrow(
                    partial(write_partition, wave=wave), "path string, records bigint"
                )
            )
        )
    return reduce(DataFrame.union, manifests)


def read_archives(
    files: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Read plain or gzipped archives into a ``CHUNK_SCHEMA`` table.

    The ``path`` column of ``files`` holds the archive URIs; null paths are ignored. Each file is streamed once,
    in its own task. If ``with_data`` is false, payloads are read and hashed but not returned. A corrupt archive
    raises ``MalformedArchive`` with its path.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
        for (uri,) in iter_rows(batches):
            fs, path = FileSystem.from_uri(uri)
            with io.BufferedReader(
                fs.open_input_stream(path, compression=None), 1 << 20
            ) as raw:
                try:
                    for record in records(
                        gzip.open(raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
                    ):
                        chunks = record.chunks(chunk_bytes)
                        for row in _iter_record_chunks(
                            record.headers,
                            record.http_head,
                            record.payload_bytes,
                            chunks,
                        ):
                            yield row if with_data else row._replace(data=None)
                except (
                    MalformedArchive,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise MalformedArchive(f"{uri}: {error}") from error

    paths = files.select("path").dropna().distinct()
    return _build_chunk_table(paths.repartition(max(1, paths.count())), read_partition)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record: record_id, record_type, page_id, url, payload_bytes, payload_digest, refers_to.

    A revisit record reports the size and digest of the original payload, and ``refers_to`` is the page ID of
    the original response. All three are null if that response is missing from ``chunks``.
    """
    metadata = store(
        project(
            chunks.where("headers IS NOT NULL"),
            "record_id",
            record_type="headers['WARC-Type']",
            page_id=_PAGE_ID,
            url="headers['WARC-Target-URI']",
            payload=struct_of("payload_bytes", "payload_digest"),
            holder="if(headers['WARC-Type'] = 'revisit', headers['WARC-Refers-To'], record_id)",
        )
    )
    originals = metadata.where("holder = record_id").groupBy("holder")
    originals = store(
        originals.agg(
            F.min("payload").alias("held"), F.min("page_id").alias("holder_page")
        )
    )
    return project(
        metadata.join(originals, "holder", "left"),
        "record_id",
        "record_type",
        "page_id",
        "url",
        "held.*",
        refers_to="if(holder <> record_id, holder_page, NULL)",
    )


def _mark_revisits(header_rows: DataFrame, min_bytes: int) -> DataFrame:
    """Mark all but the first response per payload as revisits, and set the payload digest header on both types."""
    is_response = "headers['WARC-Type'] = 'response'"
    sort_key = expr(
        struct_of(
            unnamed=f"{_PAGE_ID} IS NULL", page_id=_PAGE_ID, record_id="record_id"
        )
    )
    by_digest = header_rows.where(
        f"{is_response} AND payload_bytes >= {min_bytes:d}"
    ).groupBy("payload_digest")
    originals = by_digest.agg(
        F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("copies")
    )
    joined = header_rows.join(
        store(originals.where("copies > 1").drop("copies")), "payload_digest", "left"
    )

    revisit_map = f"map('WARC-Type', 'revisit', 'WARC-Refers-To', original, 'WARC-Profile', {literal(REVISIT_PROFILE)})"
    updated_headers = f"""map_concat(
        if(original <> record_id, {revisit_map}, map('WARC-Type', 'response')),
        map_filter(headers, (name, value) -> name NOT IN ('WARC-Type', 'WARC-Refers-To', 'WARC-Profile')
                                             AND name NOT LIKE 'WARC-%-Digest'),
        map('WARC-Payload-Digest', concat('sha256:', payload_digest)))"""
    return joined.withColumn(
        "headers", expr(f"if({is_response}, {updated_headers}, headers)")
    ).drop("original")


def _iter_record_chunks(
    headers: dict[str, str],
    http_head: bytes,
    payload_bytes: int,
    chunks: Iterable[tuple[bytes, int, str]],
) -> Iterator[_Chunk]:
    other_headers = [
        (name, value) for name, value in headers.items() if name != "WARC-Record-ID"
    ]
    for chunk_number, (data, bytes_read, digest) in enumerate(chunks):
        header_fields = (
            (other_headers, http_head) if bytes_read == payload_bytes else ()
        )
        yield _Chunk(
            headers["WARC-Record-ID"],
            chunk_number,
            data,
            bytes_read,
            digest,
            *header_fields,
        )


def _write_record(
    output: BinaryIO, rows: Iterator[_Chunk], compression_level: int
) -> None:
    header_row = next(rows)
    if header_row.headers is None:
        raise ValueError(f"record {header_row.record_id} lacks its last chunk")
    headers = {"WARC-Record-ID": header_row.record_id} | dict(header_row.headers)
    bytes_left = (
        0 if headers.get("WARC-Type") == "revisit" else header_row.payload_bytes
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW_BITS)
    output.write(
        compressor.compress(
            build_record_header(headers, len(header_row.http_head) + bytes_left)
            + header_row.http_head
        )
    )
    expected_chunk = 0
    for row in rows:
        if bytes_left and row.chunk_number == expected_chunk:
            output.write(compressor.compress(row.data))
            bytes_left = bytes_left - len(row.data)
            expected_chunk = expected_chunk + 1
    if bytes_left:
        raise ValueError(f"record {header_row.record_id} lacks chunk {expected_chunk}")
    output.write(compressor.compress(RECORD_END) + compressor.flush())


def _build_chunk_table(
    source: DataFrame, make_rows: Callable[[Iterable[pa.RecordBatch]], Iterator[_Chunk]]
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            make_rows(batches),
            lambda row: _ROW_BYTES + len(row.data or b""),
            SLICE_BYTES,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=CHUNK_SCHEMA,
            )

    return source.mapInArrow(map_partition, from_arrow_schema(CHUNK_SCHEMA))
