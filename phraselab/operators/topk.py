"""Top-k rows per group that stays balanced when one group is huge.

A plain ``row_number()`` window over ``partitionBy(group)`` sorts each
group in one task; when one group holds a third of the data, that task
holds a third of the data.  Here rows are first ranked within
``(group, salt)`` sub-groups, keeping at most ``k`` per sub-group, and only
those survivors (at most ``k × salts`` per group) are ranked per group.
The result is the exact top-k, with the same order and tie rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_of: list[str],
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked ``1..k`` per group by ``order``, in a ``rank`` column (int).

    ``salt_of`` names the columns hashed to spread one group over ``salts``
    sub-groups; rows equal in every ordering column may fall in different
    sub-groups, which is harmless because each sub-group keeps its own top k.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(salts))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_local", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
