"""Builders for small test corpora, and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "A",
    "\x00",
    "a\x00",
    "naïve 😀 文字",
    "no\u00a0break\u2003here",
    "x" * 70_000,
]


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    ddl: str = DOCS_SCHEMA,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, adding each ``extra`` column as a literal of its own name."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(table, schema)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in extra))
    )


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component[src] != component[dst]
    ]:
        for src, dst in unmerged_edges:
            component[src] = component[dst] = min(component[src], component[dst])
    return component


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
