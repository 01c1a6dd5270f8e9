"""Helpers for building expressions over multiple columns or literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(*values: Column) -> Column:
    return all_of(value.isNotNull() for value in values)


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def translate(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.try_element_at(collection_literal(mapping, "map<string,string>"), key)


def to_struct(columns: Iterable[str]) -> Column:
    """Combine the named columns into a struct. Struct comparison is null-safe and treats NaN as equal to NaN."""
    return F.expr(f"struct({', '.join(f'`{column}`' for column in columns)})")


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the named columns, so rows can be compared without shuffling those columns.

    Null equals null and NaN equals NaN. `xxhash64` skips nulls, so each column's null flag is hashed as well.
    """
    hash_inputs = [
        expr for column in columns for expr in (f"`{column}`", f"isnull(`{column}`)")
    ]
    return F.expr(
        f"array(xxhash64({', '.join(hash_inputs)}), xxhash64({', '.join(reversed(hash_inputs))}))"
    )
