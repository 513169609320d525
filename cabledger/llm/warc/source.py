"""The ``warc`` Spark data source: one row per record in ``.warc`` and ``.warc.gz`` files.

Filters on header columns are pushed down and evaluated before a record's content block is read.
Spark does not support column pruning for Python data sources, so pass a schema without ``payload``
and ``http_head`` to skip all blocks. Paths may be local or any URI supported by Arrow file systems.
"""

import io
import operator
import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from cabledger.llm.warc.records import (
    BLANK_LINE,
    READ_BYTES,
    CorruptArchiveError,
    encode_record,
    gzip_member,
    read_records,
)

# Headers with a dedicated column. All others go in the ``headers`` map, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "bigint",
    "headers": "map<string,string>",
    "http_head": "binary",
    "payload": "binary",
    "file": "string",
}
_FIELDS = {column: header.lower() for column, header in HEADER_COLUMNS.items()}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "binary": pa.binary(),
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

SUFFIXES = (".warc", ".warc.gz")
IN_PROGRESS_SUFFIX = ".open"
PARTITION_BYTES = 16 * 1024 * 1024
FILE_BYTES = 256 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
ROW_BYTES = 1024


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        local_path = uri.removeprefix("file:").removeprefix("//")
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(_FIELDS[column])
    return int(value) if column == "content_length" else value


def _can_push_down(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _can_push_down(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, api.IsNull, api.IsNotNull))
    return is_supported and ".".join(condition.attribute) in HEADER_COLUMNS


def _evaluate_filter(condition: api.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: comparisons with null return ``None``."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(headers, condition.attribute[0])
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _record_to_row(path: str, headers: dict[str, str], block: bytes | None) -> dict:
    row = {column: _header_value(headers, column) for column in HEADER_COLUMNS}
    row["headers"] = [
        entry for entry in headers.items() if entry[0] not in _FIELDS.values()
    ]
    row |= {"http_head": None, "payload": block, "file": path}
    if block and (row["content_type"] or "").startswith("application/http"):
        row["http_head"], _, row["payload"] = block.partition(BLANK_LINE)
    return row


class WarcReader(api.DataSourceReader):
    """Reader that assigns whole files to partitions, packing small files up to ``partitionBytes``.

    Files are not splittable, because a payload may contain bytes that look like a record boundary.
    """

    def __init__(self, options: dict, columns: Sequence[str]):
        self.uri, self.columns = options["path"], columns
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.conditions = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[api.InputPartition]:
        file_system, root = _resolve_file_system(self.uri)
        archives = [file_system.get_file_info(root)]
        if not archives[0].is_file:
            listing = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                info
                for info in listing
                if info.is_file and info.path.endswith(SUFFIXES)
            ]
        file_groups, group_bytes = [[]], 0
        for archive in sorted(archives, key=lambda info: (-info.size, info.path)):
            if file_groups[-1] and group_bytes + archive.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size + READ_BYTES
        return [api.InputPartition(paths) for paths in file_groups]

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        return all(
            _evaluate_filter(condition, headers) for condition in self.conditions
        )

    def _rows(self, paths: Iterable[str]) -> Iterator[dict]:
        file_system, _ = _resolve_file_system(self.uri)
        include_blocks = "payload" in self.columns or "http_head" in self.columns
        for path in paths:
            with io.BufferedReader(
                file_system.open_input_file(path), READ_BYTES
            ) as file:
                try:
                    for headers, block in read_records(
                        file, self._is_wanted, include_blocks
                    ):
                        yield _record_to_row(path, headers, block)
                except (CorruptArchiveError, zlib.error) as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        schema = pa.schema(
            [(name, _ARROW_TYPES[COLUMNS[name]]) for name in self.columns]
        )
        return pa.RecordBatch.from_pylist(rows, schema)

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            buffered_bytes += ROW_BYTES + len(row["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield self._batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield self._batch(rows)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str] = field(default_factory=list)


class WarcWriter(api.DataSourceArrowWriter):
    """Writer that appends files of about ``fileBytes`` to a folder.

    Files are gzipped at ``compressionLevel`` (0 disables compression). Tasks write temporary files
    that readers ignore. Only files from task attempts that Spark accepts are renamed on commit, so
    failed or retried tasks add no extra records.
    """

    def __init__(self, options: dict):
        self.uri = options["path"]
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self.level = int(options.get("compressionLevel", 1))
        self.now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _encode(self, row: dict) -> bytes:
        fields = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        fields["WARC-Type"] = fields["WARC-Type"] or "resource"
        fields["WARC-Record-ID"] = fields["WARC-Record-ID"] or f"<{uuid4().urn}>"
        fields["WARC-Date"] = fields["WARC-Date"] or self.now
        fields.update(row.get("headers") or ())
        http_head = row["http_head"] + BLANK_LINE if row.get("http_head") else b""
        headers = {name: value for name, value in fields.items() if value is not None}
        record = encode_record(headers, http_head + (row.get("payload") or b""))
        return gzip_member(record, self.level) if self.level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, folder = _resolve_file_system(self.uri)
        file_system.create_dir(folder)
        chunks = (
            batch.slice(offset, 64)
            for batch in iterator
            for offset in range(0, len(batch), 64)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        message = _WarcCommitMessage()
        for first_record in records:
            message.paths.append(
                f"{folder}/{uuid4().hex}{SUFFIXES[self.level > 0]}{IN_PROGRESS_SUFFIX}"
            )
            with file_system.open_output_stream(
                message.paths[-1], None, READ_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return message

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, folder = _resolve_file_system(self.uri)
        file_system.create_dir(folder)
        for message in messages:
            for path in message.paths:
                file_system.move(path, path.removesuffix(IN_PROGRESS_SUFFIX))


class WarcDataSource(api.DataSource):
    """WARC data source that reads and writes any subset of ``COLUMNS``.

    ``application/http`` blocks are split into ``http_head`` and ``payload``; other blocks go entirely
    in ``payload``. A corrupt file fails the job rather than silently dropping records.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, _validate_column_names(schema))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode append")
        _validate_column_names(schema)
        return WarcWriter(self.options)


def build_schema(columns: Iterable[str]) -> str:
    """Build the DDL schema string for a subset of ``COLUMNS``."""
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _validate_column_names(schema: StructType) -> list[str]:
    for column in schema:
        if COLUMNS.get(column.name) != column.dataType.simpleString():
            raise ValueError(
                f"{column.simpleString()} is none of {build_schema(COLUMNS)}"
            )
    return schema.names
