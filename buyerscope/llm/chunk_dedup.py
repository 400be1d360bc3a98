"""Exact de-duplication by recipes of content-defined chunks, in built-in functions only.

Each text is cut into chunks, each distinct chunk gets an identifier, and texts are compared by
their *recipe*, the ordered list of those identifiers. Only one shuffle holds any text: that of each
task's distinct chunks, which proves that no two of them share an identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from buyerscope.llm.documents import (
    apply_dedup_decisions,
    row_key,
    materialize_compacted,
    sanitized_text,
)
from buyerscope.operators.joins import join_lookup

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# A chunk can end after a sentence, or after 1,024 characters without an end of sentence.
SENTENCE_PATTERN = "[^.!?。]{1,1024}[.!?。]?|[.!?。]"
SENTENCES_PER_CHUNK = 16
MAX_CHUNK_LENGTH = 8_192
# The copies of a repeated row are listed in arrays of at most this length.
DUPLICATE_BATCH_SIZE = 65_536


def content_defined_chunks(text: Column | str) -> Column:
    """Cut a text without spaces after each sentence whose hash says so.

    As a cut depends on that sentence alone, an edit leaves the chunks around it as they are.
    """

    def mark_cut(sentence: Column) -> Column:
        is_last = pmod(xxhash64(sentence), SENTENCES_PER_CHUNK) == 0
        return when(is_last, concat(sentence, lit(" "))).otherwise(sentence)

    marked = array_join(
        transform(regexp_extract_all(text, lit(SENTENCE_PATTERN), 0), mark_cut), ""
    )
    return regexp_extract_all(marked, lit(f"[^ ]{{1,{MAX_CHUNK_LENGTH}}}"), 0)


def _explode_chunks(docs: DataFrame) -> DataFrame:
    """One row for each chunk of each row. An empty text has one empty chunk."""
    normalised = docs.select(
        row_key(),
        length(sanitized_text()).alias("n_chars"),
        regexp_replace(sanitized_text(), WHITESPACE_PATTERN, "").alias("text"),
    )
    return (
        normalised.withColumn("text_sha256", sha2("text", 256))
        .select(
            "key",
            "n_chars",
            "text_sha256",
            posexplode_outer(content_defined_chunks("text")),
        )
        .withColumnsRenamed({"pos": "place", "col": "chunk"})
        .fillna({"place": 0, "chunk": ""})
    )


def build_chunk_recipes(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Each distinct row's ``key``, ``n_chars``, ``text_sha256``, ``recipe`` and number of ``rows``.

    An identifier is the chunk's digest. Where different chunks turn out to share a digest, it also
    holds the chunk itself, so that recipes are equal exactly if the texts are.
    """
    chunks = _explode_chunks(docs)
    digest = shiftright(xxhash64("chunk"), 64 - digest_bits).alias("digest")
    ambiguous = materialize_compacted(
        chunks.select("chunk").distinct().groupBy(digest).count().filter("count > 1")
    )
    identifier = struct("digest", when(col("count") > 1, col("chunk")).alias("chunk"))
    entries = sort_array(collect_set(struct("place", identifier.alias("identifier"))))
    return (
        join_lookup(chunks.select("*", digest), ambiguous, ["digest"], ["key"])
        .groupBy("key", "n_chars", "text_sha256")
        .agg(
            entries["identifier"].alias("recipe"),
            count_if(col("place") == 0).alias("rows"),
        )
    )


def _assign_canonical_keys(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """The recipes, each with its ``group_size`` and the key of its group's ``keeper``."""
    recipes = materialize_compacted(build_chunk_recipes(docs, digest_bits))
    preference = struct(-col("n_chars"), isnull("key.doc_id"), "key")
    groups = recipes.groupBy("recipe").agg(
        F.min(preference)["key"].alias("keeper"), F.sum("rows").alias("group_size")
    )
    joined = join_lookup(
        recipes,
        materialize_compacted(groups.filter("group_size > 1")),
        ["recipe"],
        ["key"],
    )
    return joined.withColumn("keeper", coalesce("keeper", "key")).fillna(
        {"group_size": 1}
    )


def find_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Group the texts that are identical once ASCII white space is deleted.

    Gives one row per input row: ``doc_id``, the ``keep_id`` of the row that stays, ``group_size``,
    ``kept``, and ``text_sha256`` of the text without white space. The row with the most characters
    stays, and of those the one with the smallest id, a null id coming last. Null, empty and blank
    texts are one group. Of a repeated row, every copy counts and at most one is kept. Fewer
    ``digest_bits`` make recipes longer but never wrong.

    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    last = least("rows", col("first") + DUPLICATE_BATCH_SIZE - 1)
    return (
        _assign_canonical_keys(docs, digest_bits)
        .withColumn(
            "first", explode(sequence(lit(1), "rows", lit(DUPLICATE_BATCH_SIZE)))
        )
        .withColumn("copy", explode(sequence("first", last)))
        .selectExpr(
            "key.doc_id",
            "keeper.doc_id as keep_id",
            "group_size",
            "key = keeper and copy = 1 as kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that ``find_exact_copies`` keeps, with all their columns."""
    return apply_dedup_decisions(
        docs,
        _assign_canonical_keys(docs).selectExpr("key", "key = keeper as kept", "rows"),
    )
