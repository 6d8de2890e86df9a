"""Write web pages as WARC archives, and read archives in parallel splits without an index.

Within a split, a record is indistinguishable from a payload that looks like one, such as a nested
archive. Each task therefore lists every *candidate* in its split with the offset of its successor,
and only candidates reachable from the start of the file are records. Pointer jumping finds them
in a logarithmic number of steps, using arrays within a split and joins across splits.

Tasks open the archives through Arrow, which supports local and mounted folders, HDFS and the common
object stores.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purlin.llm import corpus, warc_format
from purlin.llm.arrays import to_ragged_bytes, find, batch_slices
from purlin.operators.frames import repartition_if_small
from purlin.operators.keyed import broadcast_if_small, lookup_join
from purlin.sources import datasets
from purlin.sources.files import Location, open_in_task
from purlin.workspace import checkpoint, checkpoint_iteration, new_temp_path

SPLIT_BYTES = 2**22
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

OFFSETS_TYPE = pa.list_(pa.int64())
CANDIDATES_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | {"offsets": OFFSETS_TYPE, "successors": OFFSETS_TYPE, "exits": OFFSETS_TYPE}
)
RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Eagerly write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id becomes a response, and the others become revisit records that refer to it. Rows that tie for
    the largest id are all responses, and a null id sorts lowest. Null html is treated as empty, a
    null id or url is omitted from the header, and spaces and control characters in a url are
    percent-encoded. Other columns are ignored.

    Each task writes one file, gzipped per record unless ``gzip_level`` is None, and renames it on
    completion, so task retries leave no duplicates. Returns the ``path`` and ``length`` of each
    file; an empty input produces no files.
    """
    location = Location(pages.sparkSession, output_dir)
    if location.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    output_url = location.url()
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = corpus.text_or_empty("html").cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("digest", corpus.sha256(F.col("payload")))
    originals = (
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    payloads = payloads.join(
        broadcast_if_small(checkpoint(originals)), "digest", "left"
    )
    written_files = payloads.mapInArrow(
        lambda batches: _write_file(batches, output_url, warc_date, gzip_level),
        "path string, length long",
    )
    return checkpoint(written_files)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``path`` and ``length`` of each ``.warc`` and ``.warc.gz`` file in a directory."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select("path", "length")


def read_archives(
    files: DataFrame, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from the files given by ``path`` and ``length``, plain or gzipped per record.

    Each record has a ``path``, ``offset``, header ``fields`` keyed by lowercase name, and
    ``payload``. Empty, duplicate and null entries in ``files`` are ignored. A record chain that
    breaks before the end of its file raises an error if ``strict`` is set; otherwise the records
    before the break are returned.
    """
    files = checkpoint(
        files.select("path", "length").dropna().where("length > 0").distinct()
    )
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    max_splits, total_splits = files.agg(
        F.max(splits_per_file), F.sum(splits_per_file)
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(total_splits or 1, parallelism), (total_splits or 0) * split_bytes >> 27
    )

    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.withColumn("start", starts).select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    scanned = splits.repartition(num_partitions).mapInArrow(
        _scan_splits, from_arrow_schema(CANDIDATES_SCHEMA)
    )
    candidates = checkpoint(scanned)

    entry_offsets = _find_entry_offsets(
        files, candidates, ((max_splits or 1) - 1).bit_length()
    )
    entry_offsets = entry_offsets.withColumn(
        "start", F.col("offset") - F.col("offset") % split_bytes
    )
    verified = (
        candidates.drop("exits")
        .join(entry_offsets, ["path", "start"])
        .repartition(num_partitions)
    )
    return verified.mapInArrow(
        lambda batches: _read(batches, strict), from_arrow_schema(RECORDS_SCHEMA)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from each response and revisit record.

    A revisit reports the payload of the response it refers to. Its ``payload_bytes``,
    ``payload_digest`` (SHA-1) and ``refers_to`` are null if that response is missing.
    """

    def get_header(name: str) -> Column:
        return F.col("fields")[name]

    page_metadata = F.struct(
        get_header("page-id").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    summaries = checkpoint(
        records.select(
            get_header("warc-type").alias("record_type"),
            get_header("warc-record-id").alias("record_id"),
            get_header("warc-refers-to").alias("target"),
            page_metadata.alias("own"),
        )
    )
    responses = summaries.where("record_type = 'response'")
    targets = responses.groupBy(F.col("record_id").alias("target")).agg(
        F.max("own").alias("its")
    )
    revisits = lookup_join(
        summaries.where("record_type = 'revisit'"), targets, ["target"]
    )
    return responses.selectExpr(
        "own.*", "record_type", "bigint(NULL) AS refers_to"
    ).union(
        revisits.select(
            "own.page_id",
            "its.payload_bytes",
            "its.payload_digest",
            "record_type",
            "its.page_id",
        )
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    output_dir: str,
    warc_date: str,
    gzip_level: int | None,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05}.warc{'' if gzip_level is None else '.gz'}"
    fs, path = open_in_task(output_dir)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first_batch], batches):
            for row_slice in batch_slices(
                to_ragged_bytes(batch["payload"])[1], corpus.SLICE_BYTES
            ):
                file.write(
                    b"".join(
                        _serialize_page(page, warc_date, gzip_level)
                        for page in batch[row_slice].to_pylist()
                    )
                )
        length = file.tell()
    fs.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"path": [f"{output_dir}/{file_name}"], "length": [length]})


def _serialize_page(page: dict, warc_date: str, gzip_level: int | None) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        """Build a deterministic id, so a revisit can derive its response's id without a join."""
        id_hash = hashlib.sha1(f"{page_id} ".encode() + page["digest"]).digest()
        return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"

    payload, url = page["payload"], page["url"]
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub("[\0- \x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return warc_format.serialize(
        fields, http_header if is_revisit else http_header + payload, gzip_level
    )


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (split,) = batch.slice(row_index, 1).to_pylist()
            fs, path = open_in_task(split["path"])
            with fs.open_input_file(path) as file:
                yield split, file


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets, their successors, and their chains' exit offsets."""
    for split, file in _open_splits(batches):
        magic_offsets = warc_format.magic_offsets(file, split["start"], split["end"])
        ends = {
            offset: end
            for offset in magic_offsets
            if (end := warc_format.find_record_end(file, offset))
        }
        offsets = np.array([*ends], np.int64)
        successors = np.array([*ends.values()], np.int64)
        *_, tail_indices = _build_jump_tables(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], CANDIDATES_SCHEMA)


def _build_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the index each candidate reaches in 1, 2, 4, ... steps. A tail points to itself."""
    pointers = np.arange(len(offsets))
    has_successor, successor_indices = find(offsets, successors)
    pointers[has_successor] = successor_indices
    for _ in range(len(offsets).bit_length() + 1):
        yield pointers
        pointers = pointers[pointers]


def _find_entry_offsets(
    files: DataFrame, candidates: DataFrame, num_iterations: int
) -> DataFrame:
    """Find the ``offset`` at which the record chain from the start of a file enters each split."""
    reachable = files.select("path", F.lit(0).cast("long").alias("offset"))
    if not num_iterations:
        return reachable

    jumps = (
        candidates.select("path", "end", F.inline(F.arrays_zip("offsets", "exits")))
        .where("exits >= end")
        .selectExpr("path", "offsets AS offset", "exits AS target")
    )
    # Only file starts and jump targets can be entry offsets, which leaves about one per split.
    possible_entries = reachable.union(jumps.select("path", "target"))
    jumps = jumps.join(possible_entries.distinct(), ["path", "offset"])
    for iteration in range(num_iterations):
        jumps = checkpoint_iteration(jumps, iteration)
        next_offsets = jumps.join(reachable, ["path", "offset"]).select(
            "path", "target"
        )
        reachable = checkpoint_iteration(reachable.union(next_offsets), iteration)
        first_hop = jumps.toDF("path", "offset", "via")
        second_hop = jumps.toDF("path", "via", "target")
        jumps = first_hop.join(second_hop, ["path", "via"]).drop("via")
    return reachable


def _read(batches: Iterator[pa.RecordBatch], strict: bool) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split, file in _open_splits(batches):
        for offset, end in _follow_record_chain(split, strict):
            for record in warc_format.read_records(file, offset, end):
                rows.append(
                    (split["path"], offset, [*record.fields.items()], record.payload)
                )
                buffered_bytes += len(record.block) + end - offset
            if buffered_bytes >= corpus.SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=RECORDS_SCHEMA)


def _follow_record_chain(split: dict, strict: bool) -> Iterator[tuple[int, int]]:
    """Return the start and end of each candidate reachable from the split's entry offset."""
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    is_reachable = offsets == split["offset"]
    for pointers in _build_jump_tables(offsets, successors):
        is_reachable[pointers[is_reachable]] = True
    chain_end = successors[is_reachable].max(initial=split["offset"])
    if strict and chain_end < split["end"]:
        raise ValueError(
            f"{split['path']} has no complete record at offset {chain_end}."
        )
    return zip(offsets[is_reachable].tolist(), successors[is_reachable].tolist())


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's metadata."""
    pages = repartition_if_small(datasets.table(spark, data_dir, "pages"), "page_id")
    return extract_pages(
        read_archives(write_archives(pages, new_temp_path(spark, "warc")))
    )
