"""Pipeline from raw documents to packed training sequences, built on ``buyerscope.llm``.

Each stage takes a session, the previous stage's output and the input directory. Every stage
except the last filters rows and leaves their columns unchanged. Texts are never truncated, null
ids sort last when breaking ties, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from buyerscope.llm.chunk_dedup import drop_exact_duplicates
from buyerscope.llm.decontamination import drop_contaminated, find_leaks
from buyerscope.llm.jobs import default_tokenizer, read_table
from buyerscope.llm.language_id import filter_by_language_score, train_language_model
from buyerscope.llm.near_dedup import drop_near_duplicates
from buyerscope.llm.packing import pack_documents
from buyerscope.operators.joins import repartition_if_small
from buyerscope.session import build_session
from buyerscope.sources.storage import OutputFolder, fingerprint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on rows with a ``lang`` label and keep texts in a known language.

    The filter applies to labelled and unlabelled rows alike. Null texts and texts without letters
    are dropped. If no row has a ``lang``, all rows are dropped.
    """
    docs = repartition_if_small(docs, "doc_id")
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the smallest id.

    Null and blank texts form a single group. Duplicate rows are kept at most once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicate texts.

    Two texts are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Null and blank texts are all kept. Duplicate rows are kept at most once.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain at least half of any item in the ``benchmark`` table.

    Null texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into 1,024-token sequences, one row per document segment.

    A null text yields only the separator token. Duplicate rows are each packed separately.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing the output of each.

    With an ``output_dir``, a rerun on unchanged inputs resumes at the first incomplete stage.
    Changing the tokenizer reruns only packing. A missing tokenizer raises before any stage runs.
    """
    tokenizer_hash = hashlib.sha256(Path(default_tokenizer()).read_bytes()).hexdigest()[
        :16
    ]
    output = OutputFolder(spark, output_dir)
    input_fingerprint = fingerprint(
        spark, [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_fingerprint = (
            f"{input_fingerprint}-{tokenizer_hash}"
            if name == "packing"
            else input_fingerprint
        )
        docs = output.stage(
            name, stage_fingerprint, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description=__doc__.splitlines()[0].replace("``", "")
    )
    parser.add_argument(
        "input_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one table for each stage")
    args, spark = parser.parse_args(), build_session()
    run(spark, args.input_dir, args.output_dir)
    for name, _ in STAGES:
        print(name, OutputFolder(spark, args.output_dir).read(name).count())


if __name__ == "__main__":
    main()
