"""Streaming deduplication of review records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from buyerscope.operators.joins import materialize_for_stats
from buyerscope.operators.keys import deduplicate_by_key
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.schemas import RAW_SCHEMAS, REVIEW_COLUMNS
from buyerscope.sources.storage import OutputFolder, materialize
from buyerscope.streaming.feeds import run_foreach_batch

_SCHEMA = StructType(
    [
        RAW_SCHEMAS["order_reviews"][name]
        for name in ("row_seq", "order_id", *REVIEW_COLUMNS)
    ]
)
_REVIEW_KEY_SCHEMA = StructType(
    [_SCHEMA[name] for name in ("row_seq", "order_id", "review_id")]
)


def get_review_table(output: OutputFolder) -> KeyedTable:
    """Return the table of deduplicated reviews."""
    return KeyedTable(output.spark, output.path("live_reviews"), _SCHEMA, "review_id")


def maintain_reviews(
    reviews_df: DataFrame, output_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Update ``live_reviews``, keeping the first record per ``order_id``, then per ``review_id``.

    Records are ranked by ``row_seq``, not arrival order. A late record can supersede a retained
    one and thereby restore another order's record, which ``dropDuplicates`` cannot express. The
    first record of every order is therefore stored in ``first_reviews``. Each micro-batch
    deduplicates only the affected review IDs, using the narrow ``review_claims`` index, and then
    fetches the review text only for the retained records.
    """
    output = OutputFolder(reviews_df.sparkSession, output_dir)
    first_review_table = KeyedTable(
        output.spark, output.path("first_reviews"), _SCHEMA, "order_id"
    )
    index_table = KeyedTable(
        output.spark,
        output.path("review_claims"),
        _REVIEW_KEY_SCHEMA,
        "row_seq",
        filed_by="review_id",
    )
    target_table = get_review_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = first_review_table.read(batch_id - 1, keys=batch_df).select(
            *_REVIEW_KEY_SCHEMA.names
        )
        candidates_df = deduplicate_by_key(
            batch_df.select(*_SCHEMA.names), ["order_id"], ["row_seq"]
        )
        upserts_df = materialize(
            candidates_df.join(
                existing_df.selectExpr("order_id", "struct(*) as held"),
                "order_id",
                "left",
            ).filter("held is null or row_seq < held.row_seq")
        )
        first_review_table.upsert(upserts_df, batch_id)
        superseded_df = upserts_df.filter("held is not null").selectExpr(
            "held.*", "true as gone"
        )
        index_changes_df = upserts_df.selectExpr(
            *_REVIEW_KEY_SCHEMA.names, "false as gone"
        ).union(superseded_df)
        index_table.upsert(index_changes_df, batch_id, deleted="gone")
        deduped_keys_df = materialize_for_stats(
            deduplicate_by_key(
                index_table.read(batch_id, keys=index_changes_df),
                ["review_id"],
                ["row_seq"],
            )
        )
        deduped_reviews_df = first_review_table.read(batch_id, keys=deduped_keys_df)
        changes_df = (
            index_changes_df.select("review_id")
            .distinct()
            .join(deduped_reviews_df, "review_id", "left")
        )
        target_table.upsert(
            changes_df.withColumn("gone", isnull("row_seq")), batch_id, deleted="gone"
        )

    return run_foreach_batch(reviews_df, target_table, upsert_batch, interval)
