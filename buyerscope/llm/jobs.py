"""Jobs that run the corpus operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each job reads its inputs in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    regexp_extract,
    sha1,
    sort_array,
)

from buyerscope.llm.chunk_dedup import find_exact_duplicates
from buyerscope.llm.decontamination import contamination_report, find_leaks
from buyerscope.llm.host_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_reputation,
    classify_urls,
    url_path,
)
from buyerscope.llm.language_id import identify_languages, train_language_model
from buyerscope.llm.license_scan import scan_licenses
from buyerscope.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from buyerscope.llm.near_dedup import find_near_duplicates
from buyerscope.llm.packing import pack_documents
from buyerscope.llm.page_archive import build_page_records, read_pages
from buyerscope.llm.substring_dedup import remove_repeated_substrings
from buyerscope.llm.toxicity import fit_classifier_chain, predict_categories
from buyerscope.llm.warc_source import write_warc
from buyerscope.operators.joins import join_lookup, repartition_if_small
from buyerscope.sources.storage import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Spam is first in the chain so the toxicity model can tell all-caps and noisy text from abuse.
CATEGORIES = ("spam", "toxic")
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 25% reserved as a test set."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs_df = _read_documents(spark, folder).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model_df = train_language_model(docs_df.filter("not held_out"))
    return identify_languages(docs_df, model_df).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    Pages are joined to document labels on the id in the last path segment, as in ``/en/17.html``.
    A page is bad if its document is labelled toxic or low quality.
    """
    pages_df = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path("url"), r"/(\d+)(?:\.\w+|/)?$", 1).try_cast("long")
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    labels_df = read_table(spark, folder, "labels").select(
        "doc_id", is_bad.alias("bad")
    )
    page_labels_df = join_lookup(
        pages_df.withColumn("doc_id", doc_id), labels_df, ["doc_id"], ["page_id"]
    )
    return classify_urls(
        pages_df, compute_host_reputation(page_labels_df), URL_RULES
    ).drop("url")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) as n_removed",
        "cast(size(removed_spans) as long) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, and report which items."""
    docs_df = _read_documents(spark, folder)
    return contamination_report(
        docs_df, find_leaks(docs_df, read_table(spark, folder, "benchmark"))
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``toxic`` flag and the classifier chain's category probabilities."""
    docs_df = _read_documents(spark, folder).select("doc_id", "text")
    labels_df = read_table(spark, folder, "labels").withColumn(
        "spam", 1 - col("quality")
    )
    predictions_df = predict_categories(
        docs_df, fit_classifier_chain(docs_df, labels_df, CATEGORIES), CATEGORIES
    )
    return predictions_df.selectExpr(
        "doc_id",
        "toxic_probability > 0.5 as toxic",
        "toxic_probability",
        "spam_probability",
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    archive_dir = archive_dir or create_scratch_folder(spark)
    write_warc(build_page_records(read_table(spark, folder, "pages")), archive_dir)
    size = length("payload").cast("long")
    digest = sha1("payload")
    return read_pages(
        spark, archive_dir, payload_bytes=size, payload_digest=digest
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license matches.

    ``base_labels`` covers only ``LICENSE_NAMES``, while ``labels`` covers all templates.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("license_matches")
    base_matches = F.filter(
        all_matches, lambda match: match["template"] < len(LICENSE_NAMES)
    )
    return scan_licenses(
        _read_documents(spark, folder), LICENSE_NAMES + LICENSE_NOTICES
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return pack_documents(_read_documents(spark, folder), default_tokenizer()).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(_read_documents(spark, folder), width=4, threshold=0.8)
