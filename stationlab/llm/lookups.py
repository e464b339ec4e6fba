"""Attaching one value per key to many rows when a few keys may own most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows is sent to every task. There
# can be at most 1 / share such keys, whatever the size of the input.
HOT_SHARE = 0.001
_SALTS = 4096


def attach(rows: DataFrame, lookup: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` on ``key``, balanced for any distribution of keys.

    ``lookup`` has one row per key: the key, ``copies`` (how many of ``rows``
    carry it) and the values to attach. Keys over ``HOT_SHARE`` of the rows
    are joined by broadcast, and their rows are spread by a hash of
    ``row_id`` in the shuffled join that serves all other keys. Values are
    null where the key is null or unknown. ``lookup`` is read twice, so pass
    one that is cheap to read.
    """
    values = [c for c in lookup.columns if c not in (key, "copies")]
    total = lookup.agg(F.sum("copies")).first()[0] or 0
    hot = lookup.where(F.col("copies") > F.lit(total * HOT_SHARE))
    hot = hot.select(key, F.struct(*values).alias("_hot"))
    cold = lookup.select(key, F.lit(0).alias("_salt"), F.struct(*values).alias("_cold"))
    spread = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(row_id), F.lit(_SALTS)).cast("int"))
    spread = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(row_id), F.lit(_SALTS)).cast("int")).otherwise(spread)
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("_salt", spread).join(cold, [key, "_salt"], "left")
    return joined.select(
        *rows.columns, *[F.coalesce(F.col("_hot")[v], F.col("_cold")[v]).alias(v) for v in values]
    )
