"""Helpers for embedding fitted values as column literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, get, lit

VECTOR_TYPE = "array<double>"


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build one literal from nested numeric lists; ``lit`` would add a plan node per element."""
    return from_json(lit(json.dumps(values)), data_type)


def lookup_literal(
    index_col: str, values: Mapping[int, object], value_type: str
) -> Column:
    """Look up the small integer in ``index_col`` in ``values``, returning null if it is missing."""
    entries = [values.get(i) for i in range(max(values, default=-1) + 1)]
    return get(array_literal(entries, f"array<{value_type}>"), col(index_col))
