"""Column expressions shared by several operators."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    decode,
    encode,
    forall,
    lit,
    substr,
    transform,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), lambda x: func(x))[0]


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. Offsets are zero-based code points, and ``end`` is exclusive."""

    # Fixed-width UTF-32 allows random access, whereas UTF-8 would be rescanned from the start for every span.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(
            utf32,
            (4 * span.start + 1).cast("int"),
            (4 * (span.end - span.start)).cast("int"),
        )
        return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )
