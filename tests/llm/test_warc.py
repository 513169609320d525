"""Tests for WARC round trips, third-party files, skipping and corruption on synthetic pages."""

import gzip
import io
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from cabledger.llm import queries, statements
from cabledger.llm.warc.pages import archive_pages, list_pages, read_warc
from cabledger.llm.warc.records import (
    CorruptArchiveError,
    encode_record,
    gzip_member,
    read_records,
)
from cabledger.llm.warc.source import WarcReader, WarcWriter
from tests.llm.corpus import run_sql

NESTED_RECORD = encode_record({"WARC-Type": "response"}, b"inner")
RANDOM_BYTES = random.Random(0).randbytes(300_000)
BLOCKS = [
    b"",
    b"\r\n\r\n",
    NESTED_RECORD,
    gzip_member(NESTED_RECORD, 1),
    RANDOM_BYTES,
    b"z",
]
RECORDS = [encode_record({"Number": str(i)}, block) for i, block in enumerate(BLOCKS)]
ARCHIVES_BY_FORMAT = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read(content, predicate=lambda headers: True, with_blocks=True):
    return list(read_records(io.BytesIO(content), predicate, with_blocks))


def make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(
        ["digest", "payload", "first", "record_type"], F.lit(0)
    )
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


@pytest.mark.parametrize("packing", ARCHIVES_BY_FORMAT)
def test_blocks_round_trip_and_can_be_skipped(packing):
    content = ARCHIVES_BY_FORMAT[packing]
    assert [block for _, block in read(content)] == BLOCKS
    odd_records = read(content, lambda headers: int(headers["number"]) % 2)
    assert [block for _, block in odd_records] == BLOCKS[1::2]
    assert [block for _, block in read(content, with_blocks=False)] == [None] * len(
        BLOCKS
    )


@pytest.mark.parametrize("packing", ARCHIVES_BY_FORMAT)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_rejects_truncated_file(packing, with_blocks):
    with pytest.raises(CorruptArchiveError):
        read(ARCHIVES_BY_FORMAT[packing][:-5000], with_blocks=with_blocks)


def test_members_are_valid_gzip_and_skipped_without_decompression():
    content = ARCHIVES_BY_FORMAT["members with lengths"]
    assert gzip.decompress(content) == ARCHIVES_BY_FORMAT["plain"]
    # Corrupt the large payload so that decompressing it would fail the checksum.
    corrupted = content[:100_000] + bytes(100) + content[100_100:]
    assert (
        len(read(corrupted, lambda headers: headers["number"] != "4"))
        == len(BLOCKS) - 1
    )


def test_corrupt_archive_error_includes_file_name(tmp_path):
    # Zero out the last checksum to corrupt the file.
    (tmp_path / "broken.warc.gz").write_bytes(
        ARCHIVES_BY_FORMAT["members"][:-8] + bytes(8)
    )
    reader = WarcReader({"path": str(tmp_path)}, ["payload"])
    with pytest.raises(CorruptArchiveError, match="broken.warc.gz"):
        list(reader.read(*reader.partitions()))


def test_supports_folded_and_repeated_headers_and_prevents_injection():
    ((headers, _),) = read(
        b"WARC/1.0\r\nA: 1\r\n 2\r\na: 3\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    assert headers["a"] == "1 2, 3"
    ((headers, _),) = read(encode_record({"A": "x\r\nB: y"}, b""))
    assert headers == {"a": "x%0D%0AB: y", "content-length": "0"}


def test_reads_only_committed_files_and_pushes_filters_with_sql_semantics(tmp_path):
    options = {"path": str(tmp_path), "fileBytes": 1, "partitionBytes": 100_000}
    batch = pa.record_batch(
        {"target_uri": ["a", "b", None, "ab", "c"], "payload": [b"x"] * 5}
    )
    writer = WarcWriter(options)
    reader = WarcReader(options, ["target_uri"])
    _uncommitted, commit_message = (writer.write(iter([batch])) for _ in range(2))
    writer.commit([commit_message])
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 1]

    payload_filter = api.IsNotNull(("payload",))
    uri_filter = api.Not(api.StringStartsWith(("target_uri",), "a"))
    assert reader.pushFilters([uri_filter, payload_filter]) == [payload_filter]
    batches = [
        record_batch
        for partition in reader.partitions()
        for record_batch in reader.read(partition)
    ]
    assert sorted(pa.Table.from_batches(batches)["target_uri"].to_pylist()) == [
        "b",
        "c",
    ]


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path, plan_of):
    below_threshold = "é" * 49 + "x"
    at_threshold = "é" * 50
    long_html = "<p>\r\n\r\nWARC/1.1" * 100_000
    htmls = [
        None,
        "",
        below_threshold,
        below_threshold,
        at_threshold,
        at_threshold,
        at_threshold,
        long_html,
        long_html,
    ]
    rows = [
        (page_id, "http://example.org/\n" if page_id else None, html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [*rows[4:6], (None, None, at_threshold)]
    archive_pages(make_pages_df(spark, rows[::-1]), str(tmp_path))
    refers_to = {5: 4, 6: 4, 8: 7}
    expected = [
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            refers_to.get(page_id),
        )
        for page_id, _, html in rows
        for payload, record_type in [
            ((html or "").encode(), "revisit" if page_id in refers_to else "response")
        ]
    ]
    assert Counter(map(tuple, list_pages(spark, str(tmp_path)).collect())) == Counter(
        expected
    )

    records_df = read_warc(spark, str(tmp_path))
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert ") Filter" not in plan_of(revisits_df)
    assert [row.payload for row in revisits_df.collect()] == [b""] * 4
    assert records_df.count() == len(rows)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"))
    assert list_pages(spark, str(tmp_path / "new")).collect() == []


def test_archived_sample_pages_match_reference_sql(spark, sample_archive):
    actual = sorted(map(tuple, queries.archived_pages(spark, sample_archive).collect()))
    assert actual == run_sql(sample_archive, "pages", statements.ARCHIVED_PAGES_SQL)
