"""Text normalisation and handling of the null placeholder used in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    nullif,
    regexp_replace,
)

# Export placeholder for events that never happened, such as a missing review or delivery.
NOT_APPLICABLE = "Not applicable"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def normalize_text(text: Column) -> Column:
    """Lowercase and strip outer whitespace; ``trim`` would miss tabs and non-breaking spaces."""
    # Without an explicit collation, case mapping would depend on the JVM locale.
    trimmed = collate(regexp_replace(text, _TRIM_PATTERN, ""), "UNICODE")
    return collate(lower(trimmed), "UTF8_BINARY").cast("string")


def mark_absent(value: Column) -> Column:
    """Cast to string and replace null with ``NOT_APPLICABLE``."""
    return coalesce(value.cast("string"), lit(NOT_APPLICABLE))


def unmark_absent(text: Column) -> Column:
    """Replace exact matches of ``NOT_APPLICABLE`` with null."""
    return nullif(text, lit(NOT_APPLICABLE))


def is_present(text: Column) -> Column:
    """Check that text is not null, empty or ``NOT_APPLICABLE``. Whitespace counts as present."""
    return text.isNotNull() & ~text.isin("", NOT_APPLICABLE)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
