"""Column expressions and small transformations shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in [0, ``n_buckets``). Deterministic, so task retries assign the same buckets."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), as a deterministic alternative to a random number."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and every component is a finite number."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the smallest key hashes.

    A plain top-k would collect ``max_rows`` rows from every task. Pre-filtering on a hash threshold leaves about twice
    ``max_rows`` rows in total, so the amount collected does not grow with the table.
    """
    fraction = (2 * max_rows + 30) / max(1, df.count())
    return (
        df.filter(hash_fraction(*keys) < fraction)
        .orderBy(hash_fraction(*keys))
        .limit(max_rows)
    )
