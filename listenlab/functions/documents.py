"""Strict parsing of JSON documents."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    size,
    transform,
    when,
)

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
# Sentinel keys are random so that input cannot forge them and escape the envelope undetected.
_OPENED = uuid.uuid4().hex
_CLOSED = uuid.uuid4().hex


def parse_json_strict(json_col: str, schema: str) -> Column:
    """Parse a string holding exactly one JSON document matching ``schema``; otherwise return null.

    ``from_json`` alone is too permissive: it ignores content after the first value, accepts an
    object as a single-element array, and returns partial results on error. Wrapping the input in
    an envelope exposes these cases as a corrupt record, an extra value or a missing closing key.
    """
    envelope = from_json(
        concat(
            lit(f'{{"values":{{"{_OPENED}":['), json_col, lit(f'],"{_CLOSED}":[]}}}}')
        ),
        f"values map<string, array<{schema}>>, fault string",
        _JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_closed = map_keys(parsed["values"]) == lit([_OPENED, _CLOSED])
        values = parsed["values"][_OPENED]
        is_valid = is_closed & parsed["fault"].isNull() & (size(values) == 1)
        return when(is_valid, get(values, 0))

    # Bind the envelope to a lambda argument so it is parsed once rather than once per reference.
    return get(transform(array(envelope), unwrap), 0)
