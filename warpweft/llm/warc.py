"""Indexed WARC archives that support selective reads without a full scan.

An output directory contains ``archives/*.warc.gz`` and a Parquet ``index`` table with the file, offset, length, URL
and payload digest of every record. To read records, select index rows with any filter or join. Their byte ranges
are sorted and nearby ranges are coalesced into one request, so I/O scales with the size of the selection.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from warpweft.llm.batches import slice_by_bytes
from warpweft.llm.columns import row_key
from warpweft.llm.files import make_attempt_filename, create_file, open_file
from warpweft.llm.warc_records import (
    encode_base32,
    format_record,
    new_record_id,
    parse_record,
)
from warpweft.operators.joins import lookup_join, shuffle_lookup_join
from warpweft.packing import Batches
from warpweft.partitioning import task_count
from warpweft.storage import checkpoint, qualify_path, require_paths_absent, write_table

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_WRITTEN_RECORD_SCHEMA = pa.schema(
    [*_INDEX_SCHEMA, ("key", pa.string()), ("record_id", pa.string())]
)
_RECORD_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)

_KEY_BYTES = 48
_MIN_TASK_BYTES = 2 << 20
_MAX_TASK_BYTES = 128 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    capture_time: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to the new directory ``path`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response
    and its duplicates as revisit records. Rows tied for that id are all responses, and null ids sort lowest.
    Null html becomes an empty payload, and a missing URL is written as ``about:blank``. Other columns are ignored,
    and empty input produces an empty index. ``capture_time`` sets ``WARC-Date`` and defaults to the current time.
    """
    spark = pages.sparkSession
    require_paths_absent(spark, path)
    folder = f"{qualify_path(spark, path)}/archives"
    date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(records_df: DataFrame) -> DataFrame:
        return records_df.mapInArrow(
            lambda batches: _write_archive(batches, folder, date),
            from_arrow_schema(_WRITTEN_RECORD_SCHEMA),
        )

    # Write responses first, because each revisit must reference the record id of its original.
    responses_df, revisits_df = _split_responses_and_revisits(pages, min_revisit_bytes)
    written_df = checkpoint(
        write_records(responses_df.withColumn("original", lit(None)))
    )
    originals_df = written_df.groupBy(col("key").alias("repeats")).agg(
        expr("max((page_id, url, record_id)) AS original")
    )
    revisits_df = shuffle_lookup_join(revisits_df, originals_df, "repeats").withColumn(
        "payload", lit(b"")
    )
    return write_table(
        written_df.union(write_records(revisits_df)).select(_INDEX_SCHEMA.names),
        f"{path}/index",
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(page_id, url, record_type, payload_digest, file, offset, length)`` for every record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    index_df: DataFrame, path: str, *, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Fetch and validate the record for each row of ``index_df``.

    Returns ``(page_id, url, record_type, payload_digest, refers_to, payload_bytes, payload)``. A revisit has a null
    payload, and ``refers_to`` is the page id of its response. Records up to ``max_gap`` bytes apart are coalesced
    into one request, which is limited to ``max_read`` bytes unless a single record is larger.
    """
    spark = index_df.sparkSession
    folder = f"{qualify_path(spark, path)}/archives"
    ranges_df = index_df.select("file", "offset", "length")

    def fetch_records(batches: Batches) -> Batches:
        index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for filename, rows in groupby(index_rows, itemgetter("file")):
            with open_file(f"{folder}/{filename}") as archive:
                for request in coalesce_ranges(
                    map(itemgetter("offset", "length"), rows), max_gap, max_read
                ):
                    start = request[0][0]
                    data = archive.read_at(sum(request[-1]) - start, start)
                    members = (
                        data[offset - start : offset - start + length]
                        for offset, length in request
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_record, members)), _RECORD_SCHEMA
                    )

    n_tasks = task_count(
        spark,
        ranges_df.select(F.sum("length")).first()[0] or 0,
        _MIN_TASK_BYTES,
        _MAX_TASK_BYTES,
    )
    sorted_df = ranges_df.repartitionByRange(
        n_tasks, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` byte ranges, yielding one list per read request."""
    request = []
    for offset, length in ranges:
        if request and (
            offset - sum(request[-1]) > max_gap
            or offset + length - request[0][0] > max_read
        ):
            yield request
            request = []
        request.append((offset, length))
    if request:
        yield request


def _split_responses_and_revisits(
    pages: DataFrame, min_revisit_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate pages by payload digest and return ``(responses, revisits)``.

    Responses keep their ``payload``. Revisits hold the key of their original in ``repeats``.
    """
    payload = coalesce("html", lit("")).cast("binary")
    records_df = pages.select(
        row_key("page_id", "html").alias("key"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        octet_length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    eligible_df = records_df.where(col("payload_bytes") >= min_revisit_bytes)
    digests_df = checkpoint(
        eligible_df.withColumn("content", sha2("payload", 256)).drop("payload")
    )
    groups_df = digests_df.groupBy("content").agg(
        expr("max((page_id, key)) AS original"), expr("count(*) AS n")
    )
    duplicates_df = shuffle_lookup_join(
        digests_df, groups_df.where("n > 1").drop("n"), "content"
    ).drop("content")
    revisits_df = duplicates_df.where(
        "page_id IS DISTINCT FROM original.page_id"
    ).withColumn("repeats", col("original.key"))
    revisits_df = checkpoint(revisits_df.drop("original"))
    return (
        lookup_join(
            records_df,
            revisits_df.select("key"),
            "key",
            "left_anti",
            payload_bytes=_KEY_BYTES,
        ),
        revisits_df,
    )


def _write_archive(batches: Batches, folder: str, date: str) -> Batches:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filename = f"{make_attempt_filename()}.warc.gz"
    with create_file(f"{folder}/{filename}") as archive:
        for chunk in chain([first_chunk], chunks):
            pages = chunk.to_pylist()
            for page in pages:
                page.update(
                    file=filename,
                    offset=archive.tell(),
                    payload_digest=encode_base32(page["sha1"]),
                )
                page.update(
                    record_id=new_record_id(),
                    record_type="revisit" if page["original"] else "response",
                )
                page["length"] = archive.write(format_record(page, date))
            yield pa.RecordBatch.from_pylist(pages, _WRITTEN_RECORD_SCHEMA)
