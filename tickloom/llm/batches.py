"""Helpers for running Python functions over text or list columns in bounded-size chunks."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.llm.arrays import slice_by_cost

CHUNK_SIZE = 1 << 18

_WHITESPACE = re.compile(r"\s", re.ASCII)


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on Arrow arrays of about ``CHUNK_SIZE`` bytes or list elements.

    The first column determines the chunk boundaries. A single oversized value is never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            length_func = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            for chunk_slice in slice_by_cost(
                length_func(columns[0]).fill_null(0).to_numpy(), CHUNK_SIZE
            ):
                yield func(*(column[chunk_slice] for column in columns))

    return arrow_udf(process_batches, return_type)


def iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs of about ``CHUNK_SIZE`` characters that cover the text without splitting words."""
    start = 0
    while match := _WHITESPACE.search(text, start + CHUNK_SIZE):
        yield start, text[start : match.start()]
        start = match.start()
    yield start, text[start:]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[str], T], definition: str
) -> Callable[[], T]:
    """Return a getter for ``factory(definition)``, which each Python worker builds lazily and reuses across tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create
