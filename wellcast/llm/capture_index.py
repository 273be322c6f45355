"""A two-level index from URLs to the byte ranges of their captures, laid out like ZipNum CDXJ.

Index lines are sorted by a key that starts with the reversed host, so that a site and its
subdomains are adjacent. Each *shard* of the index is a file of separately compressed blocks, with a
sparse block index that has one line per block. A lookup finds its shards and then its blocks by
binary search, and reads only those byte ranges.
"""

from __future__ import annotations

import gzip
import json
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wellcast.llm.arrays import rows_to_batches, batches_to_rows
from wellcast.llm.storage import create_file, unique_file_name, open_file, materialize
from wellcast.sources import files

CAPTURE = pa.schema(
    {
        "url_key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_URL = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}

# Upper bound for prefix scans: keys are printable ASCII, so this sorts after any key character.
_BEYOND = "\x7f"

# Hosts cannot contain this character, so URL and domain lookups never match record keys.
_RECORD_MARK = "#"


def escape_url(url: str | None) -> str:
    """Percent-encode a URL to printable ASCII without spaces; ``about:blank`` if null or blank."""
    return quote((url or "").strip(), safe=string.punctuation) or "about:blank"


def url_key(url: str | None) -> str:
    """``org,example,blog)/a?x=1&y=2`` for ``https://www.Blog.example.org:443/a?y=2&x=1#top``."""
    parts = _URL.fullmatch(escape_url(url).lower())
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    if parts["port"] and parts["port"] != _DEFAULT_PORTS.get(parts["scheme"]):
        host += f":{parts['port']}"
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}){parts['path'] or '/'}{query}"


def record_key(record_id: str) -> str:
    """Return the index key for looking up a record by id."""
    return _RECORD_MARK + record_id


@dataclass(frozen=True)
class CaptureIndex:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, captures: DataFrame, folder: str, block_lines: int = 1000
    ) -> CaptureIndex:
        """Index a materialized captures table in a new folder. Hot keys can span several shards."""
        uri = files.qualify_path(captures.sparkSession, folder)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = batched(batches_to_rows(batches), block_lines)
            if first_block := next(blocks, None):
                yield pa.RecordBatch.from_pylist(
                    [_write_shard(chain([first_block], blocks), uri)]
                )

        sorted_captures = captures.select(*CAPTURE.names).orderBy(
            "url_key", "file", "offset"
        )
        shards = sorted_captures.mapInArrow(
            write_shard, "first_key string, last_key string, name string"
        )
        materialize(shards, f"{folder}/shards")
        return cls(captures.sparkSession, folder)

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return captures matching the key of any ``url``, ignoring duplicate lookups."""
        keys = urls.select(_make_url_keys_udf()("url").alias("low"))
        return self._find(keys.withColumn("high", col("low")))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the distinct captures from any ``domain`` or its subdomains."""
        host = substring_index(_make_url_keys_udf()("domain"), ")", 1)
        prefixes = explode(
            array(*[concat(host, lit(delimiter)) for delimiter in "),:"])
        )
        keys = domains.select(prefixes.alias("low"))
        return self._find(
            keys.withColumn("high", concat("low", lit(_BEYOND)))
        ).distinct()

    def find_records(self, ids: DataFrame) -> DataFrame:
        """Return captures indexed under the ``record_key`` of each distinct ``record_id``."""
        key = concat(lit(_RECORD_MARK), "record_id")
        return self._find(ids.select(key.alias("low"), key.alias("high")).dropna())

    def _find(self, key_ranges: DataFrame) -> DataFrame:
        """Return captures with keys between ``low`` and ``high``, inclusive."""
        uri = files.qualify_path(self.spark, self.folder)
        # Small enough to collect: one row per task that wrote the index.
        shards = sorted(
            map(tuple, self.spark.read.parquet(f"{self.folder}/shards").collect())
        )

        @arrow_udf("array<int>")
        def find_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
            bounds = zip(lows.to_pylist(), highs.to_pylist())
            shard_ids = [
                list(_find_overlapping_entries(shards, low, high))
                for low, high in bounds
            ]
            return pa.array(shard_ids, pa.list_(pa.int32()))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
                bounds = (row[1:] for row in rows)
                yield from rows_to_batches(
                    _search_shard(f"{uri}/{shards[shard_id][2]}", bounds), CAPTURE
                )

        return (
            key_ranges.distinct()
            .select(explode(find_shards("low", "high")).alias("shard"), "low", "high")
            .repartition("shard")
            .sortWithinPartitions("shard", "low")
            .mapInArrow(search_partition, from_arrow_schema(CAPTURE))
        )


def _make_url_keys_udf():
    @arrow_udf("string")
    def url_keys(urls: pa.Array) -> pa.Array:
        return pa.array(map(url_key, urls.to_pylist()), pa.string())

    return url_keys


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> range:
    """Return indices of the sorted ``(first key, last key, ...)`` entries overlapping the range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return range(start, bisect_right(entries, high, key=itemgetter(0)))


def _write_shard(blocks: Iterable[Sequence[tuple]], uri: str) -> dict[str, str]:
    name, block_index = unique_file_name(), []
    with create_file(f"{uri}/{name}.cdxj.gz") as out:
        for block in blocks:
            lines = [
                f"{key} {json.dumps({'filename': file, 'offset': offset, 'length': length})}\n"
                for key, file, offset, length in block
            ]
            compressed = gzip.compress("".join(lines).encode(), 6, mtime=0)
            block_index.append((block[0][0], block[-1][0], out.tell(), len(compressed)))
            out.write(compressed)
    with create_file(f"{uri}/{name}.idx") as out:
        out.write(
            "".join(" ".join(map(str, entry)) + "\n" for entry in block_index).encode()
        )
    return {
        "first_key": block_index[0][0],
        "last_key": block_index[-1][1],
        "name": name,
    }


def _search_shard(
    path_prefix: str, key_ranges: Iterable[tuple[str, str]]
) -> Iterator[tuple]:
    with open_file(f"{path_prefix}.idx") as source:
        block_index = [line.split(" ") for line in source.read().decode().splitlines()]

    with open_file(f"{path_prefix}.cdxj.gz") as source:
        # Key ranges are sorted, so reads of the same block cluster and a small cache is enough.
        @lru_cache(4)
        def read_block(block_id: int) -> list[list[str]]:
            offset, length = map(int, block_index[block_id][2:])
            lines = (
                gzip.decompress(source.read_at(length, offset)).decode().splitlines()
            )
            return [line.split(" ", 1) for line in lines]

        for low, high in key_ranges:
            for lines in map(
                read_block, _find_overlapping_entries(block_index, low, high)
            ):
                start = bisect_left(lines, low, key=itemgetter(0))
                for key, location_json in lines[
                    start : bisect_right(lines, high, key=itemgetter(0))
                ]:
                    yield key, *json.loads(location_json).values()
