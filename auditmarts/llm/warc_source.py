"""The ``warc`` Spark data source, for WARC archives on any filesystem that PyArrow supports.

Read options are ``partition_bytes`` and ``skip_damaged``; write options are ``file_bytes``, ``split_bytes`` and
``compression_level``. Pass a schema to the reader to select columns. In addition to ``COLUMNS``, it may include any
header as a string or long column, with hyphens replaced by underscores. The writer stores such columns as headers.
"""

import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from auditmarts.llm.warc_format import (
    BLANK_LINE,
    CorruptArchiveError,
    RecordReader,
    compress_record,
)

# Columns that map to standard WARC header fields.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
COLUMNS = {
    "file": "string",
    "offset": "long",
    **dict.fromkeys(COLUMN_TO_HEADER, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}

_BLOCK_COLUMNS = {"http_head", "payload"}
_SPLITS_SUFFIX = ".splits"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to: write with mode 'append'"
            )
        return WarcWriter(self.options)


@dataclass
class WarcInputPartition(api.InputPartition):
    """The ``(path, start, end)`` byte ranges read by one task, aligned to record boundaries."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema, self._uri = schema, options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._filters: list[tuple[str, api.Filter]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down predicates that can be evaluated from record headers, and return the rest to Spark."""
        filterable_columns = {
            (field.name,)
            for field in self._schema
            if field.dataType in (StringType(), LongType())
        }
        residual_filters = []
        for predicate in filters:
            base_filter = (
                predicate.child if isinstance(predicate, api.Not) else predicate
            )
            is_supported = isinstance(
                base_filter,
                (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe, api.In),
            )
            if (
                is_supported
                and base_filter.attribute in filterable_columns
                and base_filter.attribute[0] not in _BLOCK_COLUMNS
            ):
                self._filters.append((base_filter.attribute[0], predicate))
            else:
                residual_filters.append(predicate)
        return residual_filters

    def partitions(self) -> Sequence[WarcInputPartition]:
        """Pack small files into shared partitions, and split large files at the offsets in their sidecar index."""
        partitions = [WarcInputPartition([])]
        partition_size = 0
        for path, start, end in self._stretches():
            if partition_size and partition_size + end - start > self._partition_bytes:
                partitions.append(WarcInputPartition([]))
                partition_size = 0
            ranges = partitions[-1].ranges
            partition_size += end - start
            ranges.append(
                (
                    path,
                    ranges.pop()[1] if ranges and ranges[-1][0] == path else start,
                    end,
                )
            )
        return partitions

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = _resolve_filesystem(self._uri)[0]
        schema = to_arrow_schema(self._schema)
        rows = []
        size = 0
        for row in chain.from_iterable(
            self._records(filesystem, *byte_range) for byte_range in partition.ranges
        ):
            rows.append(row)
            size += _ROW_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _stretches(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = _resolve_filesystem(self._uri)
        root_info = filesystem.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        for file in sorted(entries, key=operator.attrgetter("path")):
            if (
                file.is_file
                and file.base_name.endswith((".warc", ".warc.gz"))
                and file.base_name[0] not in "._"
            ):
                split_offsets = []
                if (
                    file.size > self._partition_bytes
                    and filesystem.get_file_info(file.path + _SPLITS_SUFFIX).is_file
                ):
                    with filesystem.open_input_file(
                        file.path + _SPLITS_SUFFIX
                    ) as splits_file:
                        split_offsets = [
                            int(line) for line in splits_file.read().split()
                        ]
                yield from (
                    (file.path, start, end)
                    for start, end in pairwise([0, *split_offsets, file.size])
                )

    def _records(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        header_columns = [
            (field.name, _header_name(field.name).lower(), field.dataType == LongType())
            for field in self._schema
            if field.name not in {"file", "offset", "headers", *_BLOCK_COLUMNS}
        ]
        with filesystem.open_input_file(path) as file:
            reader = RecordReader(file, start, end)
            try:
                for offset, headers in reader:
                    row = {"file": path, "offset": offset, "headers": headers}
                    for column, header, is_numeric in header_columns:
                        row[column] = (
                            _parse_long(headers.get(header, ""))
                            if is_numeric
                            else headers.get(header)
                        )
                    if all(
                        _evaluate_predicate(predicate, row[column])
                        for column, predicate in self._filters
                    ):
                        yield (
                            row | _split_block(headers, reader.read_block())
                            if needs_block
                            else row
                        )
            except CorruptArchiveError as error:
                if not self._skip_damaged:
                    raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Stages task output in hidden files, and on commit renames only those from task attempts that Spark accepted."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", 1 << 30))
        self._split_bytes = int(options.get("split_bytes", 1 << 20))
        self._level = int(options.get("compression_level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._uri)
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            filesystem.create_dir(root)
            self._fill(filesystem, f"{root}/.{name}", chain([first_record], records))
            names += name + _SPLITS_SUFFIX, name
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self._uri)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self._uri)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{root}/.{name}")

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> None:
        """Write records until the file reaches its target size, then write a sidecar index of split offsets."""
        size, split_offsets = 0, [0]
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for record in records:
                if size - split_offsets[-1] >= self._split_bytes:
                    split_offsets.append(size)
                size += archive.write(record)
                if size >= self._file_bytes:
                    break
        with filesystem.open_output_stream(path + _SPLITS_SUFFIX) as splits_file:
            splits_file.write(
                "".join(f"{offset}\n" for offset in split_offsets[1:]).encode()
            )

    def _record(self, row: dict) -> bytes:
        column_headers = {
            _header_name(name): row[name]
            for name in row
            if name in COLUMN_TO_HEADER or name not in COLUMNS
        }
        reserved_names = {"content-length", *map(str.lower, column_headers)}
        extra_headers = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        http_head = (
            row["http_head"].encode("latin-1", "replace") + BLANK_LINE
            if row.get("http_head")
            else b""
        )
        return compress_record(
            column_headers | extra_headers,
            http_head + (row.get("payload") or b""),
            self._level,
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), str(
            Path(uri.removeprefix("file://").removeprefix("file:")).absolute()
        )
    return fs.FileSystem.from_uri(
        "s3" + uri.removeprefix(scheme) if scheme == "s3a" else uri
    )


def _header_name(column: str) -> str:
    return COLUMN_TO_HEADER.get(column) or column.replace("_", "-").title()


def _parse_long(text: str) -> int | None:
    digits = text.removeprefix("-")
    return (
        int(text)
        if digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(text) < 2**63
        else None
    )


def _split_block(headers: Mapping[str, str], block: bytes) -> dict:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    http_head, _, payload = block.partition(BLANK_LINE)
    return {"http_head": http_head.decode("latin-1"), "payload": payload}


def _evaluate_predicate(predicate: api.Filter, value: str | int | None) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning ``None`` for unknown."""
    match predicate:
        case api.Not(child=child):
            return (
                None
                if (child_result := _evaluate_predicate(child, value)) is None
                else not child_result
            )
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe(value=expected):
            return value == expected
        case _ if value is None or predicate.value is None:
            return None
        case api.In(value=choices):
            return value in choices or (None if None in choices else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
