"""Vector operations on small numeric arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Build a vector literal via JSON, since ``lit`` would make one Py4J call per element."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def element_sum(vector: Column | str) -> Column:
    """Return the sum of the elements as a double."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(element_sum(F.transform(vector, lambda x: x * x)))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return length(F.zip_with(left, right, lambda a, b: a - b))
