"""Joins that stay balanced when one key holds a large share of the rows.

Order lines name catalogue id 0 far more often than any other id. A shuffle join sends
all rows of a key to one task, and adaptive execution can split such a task only when
both sides arrive straight from a shuffle; a side that is deduplicated or aggregated on
the join key keeps its own partitioning and is never split.

``join_per_key`` deals every key over several tasks instead: each fact row gets one of
``parts`` numbers from its own values, each dimension row is repeated once per number,
and the two meet on key and number. The plan is the same at every size and needs no search
for hot keys.

Spark estimates a dimension from its compressed files and does not count the repeats, so it
would broadcast one that fills the driver's memory. Both sides are therefore shuffled,
unless the caller says that the dimension stays small however much data there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
_PART = "__part"
_PER_KEY_HOWS = ("inner", "left", "left_semi", "left_anti")


def join_per_key(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", parts: int = PARTS, small: bool = False) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of each key dealt over ``parts`` tasks.

    ``how`` is one of inner, left, left_semi and left_anti. ``dim`` is repeated ``parts``
    times, so it should be the much smaller side. ``small`` says that it does not grow with
    the data, such as a list of states, and may be broadcast.
    """
    if how not in _PER_KEY_HOWS:
        raise ValueError(f"join_per_key supports {_PER_KEY_HOWS}, not {how!r}")
    dealt = fact.withColumn(_PART, F.pmod(F.xxhash64(*fact.columns), F.lit(parts)).cast("int"))
    repeated = dim.withColumn(_PART, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    if not small:
        repeated = repeated.hint("merge")
    return dealt.join(repeated, [key, _PART], how).drop(_PART)
