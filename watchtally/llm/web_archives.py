"""Read and write deduplicated WARC archives, which store each payload once and duplicates as revisit records.

A *capture* is a row of ``page_id``, ``url``, ``captured_at`` (UTC, as ISO 8601 text), ``content_type``,
``http_head`` and a binary ``payload``. ``http_head`` holds the HTTP status line, headers and trailing blank line
as bytes, or null if unknown. To merge archives or deduplicate crawler output, chain
:func:`read_records`, :func:`restore_captures` and :func:`write_deduplicated`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    isnull,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    sha1,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from watchtally.distributed.joins import lookup_join
from watchtally.llm.documents import BROADCAST_ROWS
from watchtally.llm.kernels.warc_files import (
    RECORD_SCHEMA,
    read_archives,
    write_archives,
)
from watchtally.sources import storage
from watchtally.sources.workspace import release, stage

UNKNOWN_TIME = "1970-01-01T00:00:00Z"

_DESCRIPTION = ["page_id", "url", "captured_at", "content_type", "http_head"]
_DIGEST_CHARACTERS = 32


def pages_to_captures(pages: DataFrame, captured_at: str = UNKNOWN_TIME) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures with the UTF-8 encoded HTML as the payload."""
    return pages.select(
        "page_id",
        "url",
        lit(captured_at).alias("captured_at"),
        lit("text/html; charset=utf-8").alias("content_type"),
        lit(None).cast("binary").alias("http_head"),
        col("html").cast("binary").alias("payload"),
    )


def write_deduplicated(
    captures: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> int:
    """Write one WARC record per capture to ``folder``, which must be new or empty, and return the record count.

    Payloads of at least ``min_payload_bytes`` are deduplicated by digest: the capture with the largest ``page_id``
    is written as a response and the rest as revisits. Null ids sort lowest, and ties are broken by hash.
    Smaller payloads are always written as responses. WARC headers are regenerated and record ids are derived from
    the capture, so reruns write the same records. ``http_head`` is preserved because it is needed to decode the payload.

    A null payload defaults to empty, a null timestamp to ``UNKNOWN_TIME``, a null or empty URL to ``about:invalid``,
    and a null ``http_head`` to a successful response. Rows identical in all six columns are deduplicated. Other
    columns are ignored, and empty input writes only the ``_SUCCESS`` marker.

    Only headers are shuffled by digest. Payloads are shuffled once, by record, so even a payload shared by a third
    of all pages causes no skew.
    """
    spark = captures.sparkSession
    folder = storage.make_empty_folder(spark, folder)
    enriched = _with_capture_metadata(captures)
    headers = stage(
        enriched.where(col("size") >= min_payload_bytes).drop("http_head", "payload"),
        "headers",
    )
    original = F.max(struct("page_id", "identity", "url", "captured_at")).alias(
        "original"
    )
    originals = (
        headers.groupBy("digest")
        .agg(original, count("*").alias("n"))
        .where(col("n") > 1)
    )
    revisits = lookup_join(headers, originals, "digest").where(
        col("identity") != col("original.identity")
    )

    archives = (
        enriched.dropDuplicates(["identity"])
        .join(
            revisits.select("identity", "original").dropDuplicates(["identity"]),
            "identity",
            "left",
        )
        # Sort so that a retried task writes the same records to each file.
        .sortWithinPartitions("identity")
        .withColumns(
            {
                "payload": when(isnull("original"), col("payload")),
                "task": spark_partition_id(),
            }
        )
        .mapInArrow(
            partial(write_archives, folder, archive_bytes),
            "name STRING, n_records BIGINT",
        )
    )
    n_records = archives.agg(F.sum("n_records")).first()[0] or 0
    storage.touch(spark, f"{folder}/_SUCCESS")
    release(headers)
    return n_records


def read_records(
    spark: SparkSession, *paths: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files at ``paths``.

    Each file is streamed by a single task. In addition to the capture columns, records have ``record_id``,
    ``record_type``, ``refers_to_record``, a base32 SHA-1 ``payload_digest`` and ``payload_bytes``. Revisits have
    no payload or size. Payloads are returned as stored, without HTTP decoding. A truncated record or a block
    digest mismatch raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(list(paths))
    )
    return files.select("path").mapInArrow(
        partial(read_archives, with_payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its original's ``payload``, ``payload_bytes`` and ``page_id`` (as ``refers_to``).

    The original is the response with the same payload digest and the largest ``page_id``. These columns stay
    null if the original is missing. Responses pass through with a null ``refers_to``.
    A revisit stored without an ``http_head`` inherits the original's ``http_head`` and ``content_type``.

    If the revisited digests are few enough to broadcast, only their payloads are shuffled. Otherwise, each task
    shuffles one payload per digest.
    """
    records = stage(records, "records")
    is_response = col("record_type") == "response"
    responses = records.where(is_response)
    revisits = records.where(~is_response).drop("payload_bytes", "payload")
    digests = revisits.select("payload_digest").where(
        length("payload_digest") == _DIGEST_CHARACTERS
    )
    revisited_digests = stage(digests.distinct(), "revisited")
    candidates = responses
    if revisited_digests.count() <= BROADCAST_ROWS:
        candidates = responses.join(
            broadcast(revisited_digests), "payload_digest", "left_semi"
        )
    originals = candidates.groupBy("payload_digest").agg(
        *(first(name).alias(name) for name in ("payload_bytes", "payload")),
        F.max(struct("page_id", "http_head", "content_type")).alias("original"),
    )
    inherited_columns = {
        name: when(isnull("http_head"), col("original")[name]).otherwise(col(name))
        for name in ("http_head", "content_type")
    }
    joined = lookup_join(revisits, originals, "payload_digest", "left")
    resolved = joined.withColumns(
        {**inherited_columns, "refers_to": col("original.page_id")}
    ).drop("original")
    return responses.unionByName(resolved, allowMissingColumns=True)


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert records to captures with full payloads. Evaluating the result raises if a revisit's original is missing."""
    missing_error = raise_error(
        concat_ws(" ", lit("No payload was read for record"), "record_id")
    )
    return resolve_revisits(records).select(
        *_DESCRIPTION, coalesce("payload", missing_error).alias("payload")
    )


def _with_capture_metadata(captures: DataFrame) -> DataFrame:
    """Normalize captures and add the payload's ``size`` and ``digest``, plus an ``identity`` hash of all fields."""
    payload = coalesce("payload", lit(b""))
    normalized = captures.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce("captured_at", lit(UNKNOWN_TIME)).alias("captured_at"),
        make_valid_utf8("content_type").alias("content_type"),
        "http_head",
        payload.alias("payload"),
        length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    return normalized.withColumn(
        "identity", unhex(sha1(to_json(struct(*_DESCRIPTION, "digest"))))
    )
