"""Expressions for numeric values and literals."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    from_json,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

FEMTOJOULES_PER_JOULE = 1e15


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def to_femtojoules(energy: Column) -> Column:
    """Convert joules to femtojoules; null if not finite. Flash energies are around 1e-14 J."""
    return when(is_finite(energy), energy * FEMTOJOULES_PER_JOULE)


def nested_literal(value: list, data_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM in one call and constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a zero-based bucket that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets))
