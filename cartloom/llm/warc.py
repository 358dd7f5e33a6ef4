"""Archive web pages as WARC files and retrieve them by URL through a capture index.

An archive directory contains ``records`` (the ``.warc.gz`` files) and ``index`` (see ``capture_index``). Payloads
are deduplicated: one page stores the payload and the others get revisit records. A revisit's index entry also
holds the original record's location, so reading a page takes at most two range reads.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    from_json,
    inline,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
    xxhash64,
)

from cartloom.llm import capture_index, warc_records
from cartloom.llm.storage import FileWriter, RangeReader, prepare_output_folder
from cartloom.llm.tasks import Batches, map_batches, rows_of, to_batches
from cartloom.llm.warc_records import Capture, DamagedRecord
from cartloom.operators.frames import spread
from cartloom.operators.joins import lookup
from cartloom.session import materialize
from cartloom.sources import files

_LOCATION_COLS = ("file", "offset", "length")
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_WRITTEN_SCHEMA = pa.schema(
    dict.fromkeys(["file", "url", "digest", "record_type"], pa.string())
    | {"offset": pa.int64(), "length": pa.int64()}
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# File offsets are bucketed by this size so that nearby records are read by the same task.
_READ_RANGE_BYTES = 1 << 20
# Bounds memory use: index entries are buffered until the file name is finalized.
_RECORDS_PER_FILE = 200_000


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> None:
    """Write and index one record per row of ``page_id``, ``url`` and ``html`` in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. Rows tied on that id, such as duplicates, are all responses.
    A page with a null id is never a revisit target. Null HTML becomes an empty payload, and null URLs are preserved.
    Files roll over no later than the record that reaches ``file_bytes``; payloads are never split. Empty input
    produces an empty archive, and other columns are ignored.
    """
    folder = f"{prepare_output_folder(pages.sparkSession, path)}/records"
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(when(col("page_id").isNotNull(), struct("page_id", "url"))).alias(
                "original"
            ),
            count("*").alias("pages"),
        )
        .filter(col("pages") > 1)
        .drop("pages")
    )
    sorted_pages = lookup(
        hashed_pages, materialize(originals), "digest"
    ).sortWithinPartitions("url", "page_id", "digest")
    task_kwargs = {
        "folder": folder,
        "captured_at": captured_at,
        "file_bytes": file_bytes,
    }
    record_metadata = materialize(
        map_batches(sorted_pages, _write_records, _WRITTEN_SCHEMA, **task_kwargs)
    )

    captures = record_metadata.select(
        "url", "digest", "record_type", struct(*_LOCATION_COLS).alias("record")
    )
    payload_locations = (
        captures.filter(col("record_type") == "response")
        .groupBy("digest")
        .agg(F.min("record").alias("original"))
    )
    original_location = when(col("record_type") == "revisit", col("original"))
    entries = materialize(
        lookup(captures, payload_locations, "digest").withColumn(
            "original", original_location
        )
    )
    capture_index.write_index(entries, f"{path}/index")


def find_captures_by_url(urls: DataFrame, path: str) -> DataFrame:
    """Return the URL, digest, record type and location of each capture whose URL key matches ``urls``, once each."""
    key = capture_index.url_key(col("url"))
    return _find_captures(urls.select(key.alias("low"), key.alias("high")), path)


def find_captures_by_domain(domains: DataFrame, path: str) -> DataFrame:
    """Return the captures for each distinct ``domain``, on its default ports and on all its subdomains."""
    return _find_captures(
        domains.select(inline(capture_index.domain_ranges(col("domain")))), path
    )


def read_pages(captures: DataFrame, path: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload`` for each capture.

    Reads only the byte ranges of the captures and of the responses they refer to. A digest mismatch
    raises ``DamagedRecord``.
    """
    range_key = xxhash64("record.file", floor(col("record.offset") / _READ_RANGE_BYTES))
    partitioned = spread(
        captures.select("url", "record", "original", range_key.alias("stretch")),
        "stretch",
    )
    folder = f"{files.to_qualified_uri(captures.sparkSession, path)}/records"
    return map_batches(
        partitioned.sortWithinPartitions("record"),
        _read_records,
        _PAGES_SCHEMA,
        folder=folder,
    )


def _find_captures(key_ranges: DataFrame, path: str) -> DataFrame:
    schema = f"url string, digest string, record_type string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
    matches = capture_index.search_index(key_ranges, f"{path}/index")
    return matches.select("url_key", inline(array(from_json("entry", schema))))


def _write_records(
    batches: Batches, folder: str, captured_at: dt.datetime, file_bytes: int
) -> Batches:
    records = _records(rows_of(batches), captured_at)
    for first_record in records:
        writer, entries = FileWriter(folder), []
        writer.append(warc_records.warcinfo(first_record[0], captured_at))
        for capture, record_type, gzip_member in itertools.chain(
            [first_record], records
        ):
            entries.append(
                (
                    capture.url,
                    capture.digest,
                    record_type,
                    *writer.append(gzip_member).values(),
                )
            )
            if writer.size >= file_bytes or len(entries) >= _RECORDS_PER_FILE:
                break
        file_name = writer.finish(
            f"pages-{TaskContext.get().partitionId():05d}-{{}}.warc.gz"
        )
        yield from to_batches(
            (
                dict(zip(_WRITTEN_SCHEMA.names, (file_name, *entry)))
                for entry in entries
            ),
            _WRITTEN_SCHEMA,
            "url",
        )


def _records(
    pages: Iterable[dict], captured_at: dt.datetime
) -> Iterator[tuple[Capture, str, bytes]]:
    for key, group in itertools.groupby(pages, itemgetter("page_id", "url", "digest")):
        for duplicate_index, page in enumerate(group):
            capture = Capture(*key, duplicate_index)
            original = page["original"]
            if original is None or original["page_id"] == capture.page_id:
                yield capture, "response", warc_records.response(
                    capture, captured_at, page["payload"]
                )
            else:
                original = Capture(**original, digest=capture.digest)
                yield capture, "revisit", warc_records.revisit(
                    capture, captured_at, len(page["payload"]), original
                )


def _read_records(batches: Batches, folder: str) -> Batches:
    with RangeReader(folder) as reader, RangeReader(folder) as originals_reader:

        @lru_cache(maxsize=8)
        def read_original(*location) -> warc_records.Record:
            return warc_records.parse(originals_reader.read(*location))

        def read_page(capture: dict) -> dict:
            fields, payload = warc_records.parse(
                reader.read(*capture["record"].values())
            )
            if fields["WARC-Type"] == "revisit":
                original_fields, payload = read_original(*capture["original"].values())
                if warc_records.get_payload_digest(
                    original_fields
                ) != warc_records.get_payload_digest(fields):
                    raise DamagedRecord(
                        f"{fields['WARC-Record-ID']} revisits a record with another payload."
                    )
            page_id, refers_to = (
                fields.get(name) and int(fields[name])
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            return dict(
                zip(
                    _PAGES_SCHEMA.names,
                    (page_id, capture["url"], fields["WARC-Type"], refers_to, payload),
                )
            )

        yield from to_batches(
            map(read_page, rows_of(batches)), _PAGES_SCHEMA, "payload"
        )
