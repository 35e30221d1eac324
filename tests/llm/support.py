"""Helpers for building small test corpora, plus brute-force reference implementations. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "size copies unit target weight node label score fingerprint identity place masked spans payload content length "
    "block cell point root trip run perspective"
).split()


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).coalesce(2)


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def generate_text(rng: Random, num_words: int) -> str:
    syllables = "ka lo mi nu pe ri sa tu ve wo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
