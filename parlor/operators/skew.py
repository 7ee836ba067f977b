"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = "_split_key"


def split_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner", spread_nulls_by: str | None = None
) -> DataFrame:
    """Equi-join whose hot keys adaptive execution can spread over several tasks.

    Adaptive execution splits a skewed partition only if both inputs are exchanged for
    the join itself. An aggregate that is already partitioned by the key feeds the join
    directly, and then a hot key stays in one task. The extra join column, a function of
    the key, makes Spark exchange both inputs, at the price of moving the aggregate once
    more. Rows are those of the plain join.

    An outer join keeps rows with a null key, which match nothing but share one task.
    ``spread_nulls_by`` names a column of ``left`` with many values that deals them out.
    """
    keys = [keys] if isinstance(keys, str) else keys
    split = own = F.pmod(F.hash(*keys), F.lit(2))
    if spread_nulls_by:
        some_null = reduce(or_, [F.col(k).isNull() for k in keys])
        own = F.when(some_null, F.hash(spread_nulls_by)).otherwise(split)
    joined = left.withColumn(_SPLIT, own).join(right.withColumn(_SPLIT, split), [*keys, _SPLIT], how)
    return joined.drop(_SPLIT)
