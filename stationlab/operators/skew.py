"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

The large side's rows of a hot key are spread over ``salts`` buckets by a
hash of their own columns, and the small side's row for that key is copied
once per bucket; other keys keep bucket 0 and are not copied. The salt is a
hash, never a random number, so a partition recomputed after an executor is
lost gets the same salts and the join neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.sizing import broadcast_if_small
from stationlab.session import checkpoint_dir

# Rows per salt bucket aimed for when a key is split.
ROWS_PER_SALT = 2_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys holding at least ``min_rows`` rows, with the number of salt buckets each gets.

    There are at most (rows / min_rows) such keys, so the result is small.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_rows)
    return counts.select(
        key, F.greatest(F.lit(2), F.ceil(F.col("rows") / F.lit(ROWS_PER_SALT))).cast("int").alias("salts")
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``key``, splitting keys of ``large`` with ``min_rows`` rows or more.

    ``how`` is 'inner' or 'left' (every row of ``large`` kept). ``small``
    must hold at most one row per key for the hot keys, as a dimension does.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    # Counted once: the size check and both sides of the join read the same result.
    checkpoint_dir(large.sparkSession)
    hot = broadcast_if_small(hot_keys(large, key, min_rows).checkpoint())
    salt_count = F.coalesce(F.col("salts"), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted_large = large.join(hot, key, "left").withColumn("salt", F.pmod(row_hash, salt_count).cast("int")).drop("salts")
    copies = small.join(hot, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).drop("salts")
    return salted_large.join(copies, [key, "salt"], how).drop("salt")

