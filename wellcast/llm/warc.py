"""Store web pages in WARC 1.1 archives that support lookup by URL without a full scan.

Each record is a separate gzip member, so any byte range from the capture index can be decompressed
independently. Duplicate payloads are stored once, and the other pages get ``revisit`` records. The
original response is also indexed by record ID, so a revisit can be resolved with a direct lookup.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    sha1,
    shiftright,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wellcast.llm.arrays import rows_to_batches, batches_to_rows
from wellcast.llm.capture_index import (
    CAPTURE,
    CaptureIndex,
    escape_url,
    record_key,
    url_key,
)
from wellcast.llm.storage import (
    create_file,
    unique_file_name,
    open_file,
    materialize_scratch,
    workspace,
)
from wellcast.operators.joins import join_lookup
from wellcast.operators.skew import join_broadcast_or_salted
from wellcast.session import shuffle_partitions
from wellcast.sources import files

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"

# Captures in the same 4 MB block of a file are read by one task, in offset order.
_RUN_BITS = 22


@dataclass(frozen=True)
class WebArchive:
    """A folder with WARC files under ``records`` and their capture index under ``index``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        folder: str,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 10**9,
        block_lines: int = 1000,
        captured_at: datetime | None = None,
    ) -> WebArchive:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

        The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the highest page ID becomes the ``response`` and
        the rest become revisits. Rows tied for that ID are all responses, and null IDs rank lowest.
        A null URL is recorded as ``about:blank``, other columns are ignored, and empty input
        produces an empty archive. Files roll over once they reach ``file_bytes``.
        """
        spark = pages_df.sparkSession
        uri = files.qualify_path(spark, f"{folder}/records")
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return rows_to_batches(
                _write_files(batches_to_rows(batches), uri, warc_date, file_bytes),
                CAPTURE,
            )

        payload = coalesce("html", lit("")).cast("binary")
        hashed_df = pages_df.select(
            col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            unhex(sha1(payload)).alias("digest"),
        )
        originals_df = (
            hashed_df.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original_id"), count("*").alias("n_pages"))
            .filter("n_pages > 1")
            .drop("n_pages")
        )
        with workspace(spark, "web-archive") as materialize_temp:
            joined_df = join_broadcast_or_salted(
                hashed_df, materialize_temp(originals_df), ["digest"], "left"
            )
            captures_df = materialize_temp(
                joined_df.mapInArrow(write_partition, from_arrow_schema(CAPTURE))
            )
            CaptureIndex.write(captures_df, f"{folder}/index", block_lines)
        return cls(spark, folder)

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read the record for each capture returned by the index. Revisits have a null payload."""
        uri = files.qualify_path(self.spark, f"{self.folder}/records")

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (file_name, _), locations in groupby(
                batches_to_rows(batches), itemgetter(0, 1)
            ):
                with open_file(f"{uri}/{file_name}") as source:
                    members = (
                        source.read_at(length, offset)
                        for *_, offset, length in locations
                    )
                    yield from rows_to_batches(
                        map(_parse_record, map(gzip.decompress, members)), RECORD_SCHEMA
                    )

        block_id = shiftright("offset", _RUN_BITS).alias("run")
        # The rows are small but trigger large reads, so fix the partition count to prevent coalescing.
        return (
            captures_df.select("file", block_id, "offset", "length")
            .repartition(shuffle_partitions(self.spark), "file", "run")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_ranges, from_arrow_schema(RECORD_SCHEMA))
        )

    def fetch(self, captures_df: DataFrame) -> DataFrame:
        """Like ``read``, but fill in each revisit's payload from anywhere in the archive.

        Each payload is read once for all revisits that reference it, and hot join keys are salted.
        """
        records_df = materialize_scratch(self.read(captures_df), "records")
        is_revisit = col("record_type") == "revisit"
        revisits_df = records_df.filter(is_revisit).drop("payload")
        referenced_ids_df = revisits_df.select(
            col("refers_to_record").alias("record_id")
        )
        responses_df = self.read(
            self.index.find_records(referenced_ids_df).dropDuplicates(["url_key"])
        )
        payloads_df = responses_df.select(
            col("record_id").alias("refers_to_record"), "payload"
        )
        resolved_df = join_lookup(revisits_df, payloads_df, ["refers_to_record"])
        return records_df.filter(~is_revisit).unionByName(resolved_df)


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, adding that page ID as ``refers_to``.

    The looked-up values are null if the response is not in ``records_df``. Small lookups are
    broadcast, so ``columns`` should hold compact metadata. Use ``WebArchive.fetch`` for payloads.
    """
    records_df = materialize_scratch(records_df, "records")
    referenced_ids_df = records_df.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses_df = (
        records_df.join(referenced_ids_df, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(first(struct("page_id", *columns)).alias("_response"))
    )
    responses_df = materialize_scratch(responses_df, "revisited")
    joined_df = join_broadcast_or_salted(
        records_df, responses_df, ["refers_to_record"], "left"
    )
    resolved_cols = {name: coalesce(col("_response")[name], name) for name in columns}
    return joined_df.withColumns(
        {**resolved_cols, "refers_to": col("_response.page_id")}
    ).drop("_response")


def _write_files(
    pages: Iterator[tuple], uri: str, warc_date: str, file_bytes: int
) -> Iterator[tuple]:
    for first_page in pages:
        file_name = f"{unique_file_name()}.warc.gz"
        with create_file(f"{uri}/{file_name}") as out:
            for page in chain([first_page], pages):
                member = gzip.compress(_format_record(*page, warc_date), 6, mtime=0)
                page_id, url, _, digest, original_id = page
                location = file_name, out.tell(), len(member)
                yield url_key(url), *location
                if original_id is not None and original_id == page_id:
                    yield record_key(_record_id(page_id, digest)), *location
                out.write(member)
                if out.tell() >= file_bytes:
                    break


def _record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record ID so revisits can reference a response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
    warc_date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    block = (
        _HTTP_HEADER.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    return (
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        fields.get("WARC-Refers-To"),
        payload if fields["WARC-Type"] == "response" else None,
    )
