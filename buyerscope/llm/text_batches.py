"""Helpers for applying Python functions to a text column in size-bounded Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from buyerscope.llm.arrays import iter_text_blocks
from buyerscope.llm.documents import sanitized_text, with_struct_fields
from buyerscope.operators.batches import Batches, map_batches, register_pickle_by_value


def with_text_fields(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    fields: StructType,
) -> DataFrame:
    """Add ``fields`` by applying ``compute`` to text blocks. Only the text is sent to Python."""
    field_names = fields.names

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts):
                yield pa.StructArray.from_arrays(
                    list(compute(texts[block])), field_names
                )

    register_pickle_by_value()
    return with_struct_fields(docs, arrow_udf(compute_fields, fields)(sanitized_text()))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches to bound the size of the ``text`` column in each."""
    return (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    )


def map_text_blocks(
    df: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``compute`` over size-bounded blocks of a DataFrame that has a ``text`` column."""
    return map_batches(
        df, lambda batches: map(compute, split_text_batches(batches)), schema
    )
