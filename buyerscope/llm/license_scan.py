"""Finding licence notices through a positional index of rare words, in built-in functions only.

The index lists each word of each template with its position and its inverse document frequency in
the corpus. It is small and goes into the plan as a constant, so files are never shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    element_at,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from buyerscope.llm.documents import sanitized_text, with_struct_fields
from buyerscope.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)

# A word is anything but the ASCII characters that are neither letter nor digit. Java looks listed
# characters up in a table, which is several times faster than its test of ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
_POSTINGS_TYPE = "array<struct<word: string, offset: int, weight: double>>"
_INDEX_TYPE = (
    f"array<struct<template: int, label: string, rarest: {_POSTINGS_TYPE}, postings: {_POSTINGS_TYPE}, "
    f"phrases: array<{_POSTINGS_TYPE}>>>"
)


def _tokenize_document() -> Column:
    lowered = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """The inverse document frequency, over all files, of each word of the templates."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template.text)}
    )
    present = array_intersect(
        _tokenize_document(), split(lit(" ".join(vocabulary)), " ")
    )
    # The empty word stands for the file itself.
    found = docs.select(explode(array_append(present, "")).alias("word"))
    counts = Counter(dict(found.groupBy("word").count().collect()))
    return {
        word: math.log((counts[""] + 2) / (counts[word] + 1)) for word in vocabulary
    }


def _build_index_entry(template: LicenseTemplate, rarity: Mapping[str, float]) -> dict:
    """A template's postings, at offsets from the start of its first key phrase."""
    words = _tokenize_template(template.text)
    spans = []
    for phrase in map(_tokenize_template, template.phrases or [template.text]):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not (phrase and starts):
            raise ValueError(
                f"A key phrase of {template.label!r} is not part of its text."
            )
        spans.append(slice(starts[0], starts[0] + len(phrase)))
    postings = [
        {"word": word, "offset": place - spans[0].start, "weight": rarity[word]}
        for place, word in enumerate(words)
    ]
    return {
        "label": template.label,
        "rarest": sorted(postings[spans[0]], key=lambda posting: -posting["weight"])[
            :2
        ],
        "postings": postings,
        "phrases": [postings[span] for span in spans],
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _candidate_starts(words: Column, rare_places: Column, template: Column) -> Column:
    """Where the file has the template's two rarest mandatory words at the right distance."""

    def starts_implied_by(posting: Column) -> Column:
        own = F.filter(rare_places, lambda place: words[place] == posting["word"])
        return transform(own, lambda place: place - posting["offset"])

    first, second = (element_at(template["rarest"], index) for index in (1, -1))
    return array_intersect(starts_implied_by(first), starts_implied_by(second))


def _verify_candidate(
    words: Column, template: Column, start: Column, slack: int
) -> Column:
    """The match at a candidate start, with a score of null unless all key phrases are there."""
    shifts = sequence(lit(-slack), lit(slack))

    def stands(posting: Column, shift: Column | int) -> Column:
        return get(words, start + posting["offset"] + shift).eqNullSafe(posting["word"])

    def stands_whole(phrase: Column, shift: Column | int) -> Column:
        return forall(phrase, lambda posting: stands(posting, shift))

    has_phrases = stands_whole(template["phrases"][0], 0) & forall(
        template["phrases"],
        lambda phrase: exists(shifts, lambda by: stands_whole(phrase, by)),
    )
    found = F.filter(
        template["postings"],
        lambda posting: exists(shifts, lambda by: stands(posting, by)),
    )
    score = _array_sum(found["weight"]) / _array_sum(template["postings"]["weight"])
    return struct(
        start.cast("long").alias("start"),
        template["template"].alias("template"),
        template["label"].alias("label"),
        when(has_phrases, score).alias("score"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_score: float = 0.7,
    slack: int = 2,
) -> DataFrame:
    """Add ``n_words`` and the sorted ``license_matches`` of its whole ``text`` to every row.

    A match has the ``start`` of the first key phrase, counted in words from 0, the number of the
    ``template``, its ``label`` and a ``score``: the share of the template's rarity that stands in
    the file, each word within ``slack`` places of where it belongs. It needs every key phrase and
    at least ``min_score``. Since the words that are looked up are mandatory, none is missed.

    Punctuation, line breaks and the case of A to Z do not matter. Overlapping matches all count.
    A null or empty text has no words and no matches. Rows are judged one by one, so ids and
    repeated rows play no part, except that each row counts towards the rarities.

    Other columns pass through, unless a result column replaces them. An empty table stays empty.
    """
    rarity = _compute_idf(docs, templates)
    entries = [
        {"template": number, **_build_index_entry(template, rarity)}
        for number, template in enumerate(templates)
    ]
    index = from_json(lit(json.dumps(entries)), _INDEX_TYPE)
    rare_words = sorted(
        {posting["word"] for entry in entries for posting in entry["rarest"]}
    )

    def matches(words: Column, rare_places: Column) -> Column:
        def of_template(template: Column) -> Column:
            starts = _candidate_starts(words, rare_places, template)
            return transform(
                starts, lambda start: _verify_candidate(words, template, start, slack)
            )

        verified = flatten(transform(index, of_template))
        return sort_array(F.filter(verified, lambda match: match["score"] >= min_score))

    def scan(words: Column) -> Column:
        rare_places = array_compact(
            transform(words, lambda word, place: when(word.isin(rare_words), place))
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            _let(rare_places, lambda places: matches(words, places)).alias(
                "license_matches"
            ),
        )

    return with_struct_fields(docs, _let(_tokenize_document(), scan))
