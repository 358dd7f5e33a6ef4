"""A two-level index from URLs to captures, modeled on the ZipNum CDX indexes used by web archives.

Each entry is a line ``key {json}``. The key reverses the host's labels, so a domain and all its subdomains form one
key range. Lines are sorted across files and split into blocks, each stored as a gzip member. An index folder contains:

- ``index-*.cdx.gz``: the compressed blocks.
- ``index-*.idx``: each file's directory, a sparse index with one line ``first_key last_key offset length`` per block.
- ``parts``: a Parquet table with the key range of each file. It is written last and marks the index as complete.

A lookup binary searches for the files and then for the blocks, and reads only those blocks' byte ranges. Range
partitioning distributes a host or URL over multiple files in proportion to its share of the captures.
"""

from __future__ import annotations

import gzip
import itertools
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
)

from cartloom.llm.storage import FileWriter, RangeReader, prepare_output_folder
from cartloom.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    rows_of,
    to_batches,
)
from cartloom.llm.words import lower_ascii
from cartloom.operators.frames import spread
from cartloom.session import SHUFFLE_PARTITIONS_SETTING
from cartloom.sources import files

# Lookups broadcast one key range per index file, so the file count is capped. Past the cap, files grow instead.
MAX_FILES = 50_000

_LINES_PER_FILE = 2_000_000
_PARTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["first_key", "last_key", "blocks_file", "directory_file"], pa.string()
    )
)
_ROUTED_SCHEMA = pa.schema(
    {"part": pa.int32(), "low": pa.string(), "high": pa.string()}
)
_ENTRIES_SCHEMA = pa.schema({"url_key": pa.string(), "entry": pa.string()})

# Matches scheme, user info, host (group 1), port (group 2), and path with query (group 3).
_URL_PATTERN = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(?=[/?#]|\z)/?([^#]*)"
_MAX_CODE_POINT = "\U0010ffff"


def url_key(url: Column) -> Column:
    """Return the sort key of a URL: ``https://www.Example.com/a?b#c`` becomes ``com,example)/a?b``.

    The scheme, user info, a leading ``www``, default ports and the fragment are dropped, and spaces and control
    characters become ``%20``. Any string is accepted; null is treated as the empty string.
    """
    sanitized = regexp_replace(
        make_valid_utf8(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path_query = (
        regexp_extract(sanitized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return concat(
        _reversed_host(host),
        regexp_replace(port, r"^:(80|443)?$", ""),
        lit(")/"),
        path_query,
    )


def domain_ranges(domain: Column) -> Column:
    """Return two key ranges (``low``, ``high``): one for a domain's own pages and one for its subdomains."""
    prefixes = [
        concat(_reversed_host(domain), lit(delimiter)) for delimiter in (")", ",")
    ]
    return array(
        *[
            struct(low.alias("low"), concat(low, lit(_MAX_CODE_POINT)).alias("high"))
            for low in prefixes
        ]
    )


def write_index(captures: DataFrame, path: str, block_bytes: int = 256 << 10) -> None:
    """Index materialized ``captures`` by ``url`` in the new folder ``path``. Each entry includes all columns.

    A block is closed after the line that brings its uncompressed size to ``block_bytes``.
    """
    spark = captures.sparkSession
    parts = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        math.ceil(captures.count() / _LINES_PER_FILE),
    )
    # A space sorts before every character in a key, so sorting by line also sorts by key.
    line = concat(url_key(col("url")), lit(" "), to_json(struct("*")), lit("\n")).alias(
        "line"
    )
    lines = (
        captures.select(line)
        .repartitionByRange(min(parts, MAX_FILES), "line")
        .sortWithinPartitions("line")
    )
    manifest = map_batches(
        lines,
        _write_part,
        _PARTS_SCHEMA,
        folder=prepare_output_folder(spark, path),
        block_bytes=block_bytes,
    )
    manifest.write.parquet(f"{path}/parts")


def search_index(ranges: DataFrame, path: str) -> DataFrame:
    """Return ``url_key`` and the JSON ``entry`` for captures in each distinct range, ``low`` to ``high`` inclusive."""
    spark = ranges.sparkSession
    manifest = spark.read.parquet(f"{path}/parts").toArrow().sort_by("blocks_file")
    parts = spark.sparkContext.broadcast(manifest.to_pydict())
    routed = map_batches(
        ranges.select("low", "high").dropna().distinct(),
        _route_requests,
        _ROUTED_SCHEMA,
        parts=parts,
    )
    requests = spread(routed, "part").sortWithinPartitions("part", "low")
    return map_batches(
        requests,
        _search_batches,
        _ENTRIES_SCHEMA,
        parts=parts,
        folder=files.to_qualified_uri(spark, path),
    )


def _reversed_host(host: Column) -> Column:
    return array_join(
        reverse(split(regexp_replace(lower_ascii(host), r"^www\.|\.$", ""), r"\.")), ","
    )


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _find_overlapping_ranges(
    first_keys: list[str], last_keys: list[str], request: dict
) -> range:
    """Return the indices of the sorted key ranges that overlap the requested range."""
    return range(
        bisect_left(last_keys, request["low"]),
        bisect_right(first_keys, request["high"]),
    )


def _write_part(batches: Batches, folder: str, block_bytes: int) -> Batches:
    block_writer, directory = None, []
    for batch in rebatch_by_bytes(batches, "line", block_bytes):
        lines = batch["line"].to_pylist()
        block_writer = block_writer or FileWriter(folder)
        location = block_writer.append(
            gzip.compress("".join(lines).encode(), compresslevel=6, mtime=0)
        )
        directory.append(
            (
                _extract_key(lines[0]),
                _extract_key(lines[-1]),
                str(location["offset"]),
                str(location["length"]),
            )
        )
    if block_writer:
        name = f"index-{TaskContext.get().partitionId():05d}-{{}}"
        directory_writer = FileWriter(folder)
        directory_writer.append(
            "".join(" ".join(entry) + "\n" for entry in directory).encode()
        )
        part = (
            directory[0][0],
            directory[-1][1],
            block_writer.finish(f"{name}.cdx.gz"),
            directory_writer.finish(f"{name}.idx"),
        )
        yield pa.record_batch([[value] for value in part], _PARTS_SCHEMA)


def _route_requests(batches: Batches, parts: Broadcast) -> Batches:
    bounds = parts.value["first_key"], parts.value["last_key"]
    requests = (
        request | {"part": part}
        for request in rows_of(batches)
        for part in _find_overlapping_ranges(*bounds, request)
    )
    return to_batches(requests, _ROUTED_SCHEMA, "low")


def _search_batches(batches: Batches, parts: Broadcast, folder: str) -> Batches:
    with RangeReader(folder) as reader:
        for part, requests in itertools.groupby(rows_of(batches), itemgetter("part")):
            file_names = (
                parts.value["directory_file"][part],
                parts.value["blocks_file"][part],
            )
            yield from to_batches(
                _search_part(reader, *file_names, requests), _ENTRIES_SCHEMA, "entry"
            )


def _search_part(
    reader: RangeReader, directory_file: str, blocks_file: str, requests: Iterable
) -> Iterator[dict]:
    directory = [
        line.split(" ")
        for line in reader.read(directory_file).decode().split("\n")[:-1]
    ]
    first_keys, last_keys, offsets, lengths = zip(*directory)

    @lru_cache(maxsize=2)
    def read_block_lines(block_idx: int) -> list[str]:
        compressed = reader.read(
            blocks_file, int(offsets[block_idx]), int(lengths[block_idx])
        )
        return gzip.decompress(compressed).decode().split("\n")[:-1]

    for request in requests:
        for lines in map(
            read_block_lines, _find_overlapping_ranges(first_keys, last_keys, request)
        ):
            start = bisect_left(lines, request["low"], key=_extract_key)
            for line in lines[
                start : bisect_right(lines, request["high"], key=_extract_key)
            ]:
                yield dict(zip(_ENTRIES_SCHEMA.names, line.split(" ", 1)))
