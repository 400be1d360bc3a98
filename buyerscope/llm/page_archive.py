"""Archive web pages as WARC records, deduplicating large payloads, and read them back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from buyerscope.llm.warc_source import read_warc
from buyerscope.operators.joins import join_lookup
from buyerscope.sources.storage import materialize

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Page-ID"
HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(*key_columns: Column | str) -> Column:
    """Build a name-based UUID so that record ids are stable across task retries."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: datetime | None = None
) -> DataFrame:
    """Build one record for ``write_warc`` from each row of ``page_id``, ``url`` and ``html``.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id becomes
    the response record and the others become revisit records. Duplicates are detected by SHA-256
    to avoid shuffling payloads. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and null ids sort first. Duplicate rows produce duplicate records.
    ``captured_at`` defaults to the current time.

    Pages are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn("record_id", _record_id("page_id", "target_uri", "content"))
    duplicate_payloads = (
        records.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id")).alias("last"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr("content", "last.record_id as response_id")
    )
    is_revisit = col("response_id") != col("record_id")
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return join_lookup(
        records, materialize(duplicate_payloads), ["content"], ["record_id"]
    ).select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "record_id",
        lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        when(is_revisit, col("response_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            lit(PAGE_ID_FIELD),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            when(is_revisit, REVISIT_PROFILE),
        ).alias("headers"),
        concat(lit(HTTP_HEADERS), length("payload").cast("string")).alias(
            "http_headers"
        ),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )


def read_pages(spark: SparkSession, folder: str, **payload_exprs: Column) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and content.

    The content columns are the named expressions over ``payload``, or ``html`` by default. They are
    evaluated on responses before the join to revisits, so selecting a digest avoids shuffling
    payloads. ``refers_to`` is the page id of a revisit's response. If that response is missing from
    the folder, both ``refers_to`` and the content are null.
    """
    payload_exprs = payload_exprs or {"html": col("payload").cast("string")}
    page_columns = [
        col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    content_columns = [expr.alias(name) for name, expr in payload_exprs.items()]
    responses = read_warc(spark, folder, col("record_type") == RESPONSE)
    responses = materialize(
        responses.select(*page_columns, "record_id", *content_columns)
    )
    revisits = read_warc(spark, folder, col("record_type") == REVISIT, payloads=False)
    revisits = materialize(
        revisits.select(*page_columns, col("refers_to").alias("record_id"))
    )
    targets = responses.selectExpr("record_id", "page_id as refers_to", *payload_exprs)
    targets = targets.dropDuplicates(["record_id"])
    resolved = join_lookup(revisits, targets, ["record_id"], ["page_id"])
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")
