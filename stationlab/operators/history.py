"""Every version of each reading with the time during which it was current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.latest import KEY, VERSION_ORDER, dated_readings

# The delivered content of a reading; a change in any of it makes a new version.
CONTENT = VERSION_ORDER[1:]


def reading_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a reading: its key, its content, ``valid_from`` and ``valid_to``.

    A delivery starts a version if its content differs from the delivery
    before it, so an unchanged repeat starts none and a return to earlier
    content does. Of deliveries at the same time only the greatest counts.
    The last version has no ``valid_to``. The versions valid at any time are
    the current readings of what had been delivered by then.

    Both passes over a reading's deliveries share one shuffle and one sort.
    """
    deliveries = Window.partitionBy(*KEY).orderBy("loaded_at", *CONTENT)
    following = F.lead(F.struct("loaded_at")).over(deliveries)
    counting = dated_readings(raw).withColumn("last", following.isNull() | ~following["loaded_at"].eqNullSafe(F.col("loaded_at"))).where("last")
    before = F.lag(F.struct(*CONTENT)).over(deliveries)
    same = reduce(lambda a, b: a & b, [before[c].eqNullSafe(F.col(c)) for c in CONTENT])
    versions = counting.withColumn("starts", before.isNull() | ~same).where("starts")
    return versions.select(*KEY, *CONTENT, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(deliveries).alias("valid_to"))
