"""Which columns determine others in a table, and how many rows break each rule.

A rule says that rows that agree in some columns, the determinant, agree in one more. The
search goes through sets of columns level by level, smallest first. A set is extended only
while it can tell something new: not if it almost identifies the rows already, not if one
of its columns follows from the others, and not for columns that a part of it determines.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES = T.StructType(
    [
        T.StructField("determinant", T.ArrayType(T.StringType())),
        T.StructField("dependent", T.StringType()),
        T.StructField("repeated_rows", T.LongType()),
        T.StructField("breaking_rows", T.LongType()),
    ]
)


def _measured(df: DataFrame, rules: Sequence[tuple[tuple[str, ...], str]]) -> list[tuple[int, int]]:
    """Per rule, the rows whose determinant occurs more than once, and those among them to
    drop before the rule holds.

    All rules are measured in one pass. Rows are counted per rule and values before they
    are shuffled, so a value that many rows share costs no more than others.
    """

    def value(columns: Sequence[str]):
        return F.array(*(F.col(f"`{c}`").cast("string") for c in columns)).cast("array<string>")

    each = F.array(*(F.struct(F.lit(i).alias("rule"), value(found).alias("of"), F.col(f"`{dependent}`").cast("string").alias("is")) for i, (found, dependent) in enumerate(rules)))
    counts = df.select(F.explode(each).alias("r")).groupBy("r.rule", "r.of", "r.is").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("rule", "of").agg(F.sum("n").alias("n"), F.max("n").alias("most")).where("n > 1")
    found = {row["rule"]: (row["n"], row["n"] - row["most"]) for row in groups.groupBy("rule").agg(F.sum("n").alias("n"), F.sum("most").alias("most")).collect()}
    return [found.get(i, (0, 0)) for i in range(len(rules))]


def column_dependencies(df: DataFrame, max_columns: int = 2, max_breaking: float = 0.01, min_repeated: float = 0.05, min_gain: float = 0.5) -> DataFrame:
    """Rules that hold in ``df`` but for at most ``max_breaking`` of the rows they speak of.

    Determinants have up to ``max_columns`` columns and no superfluous one. A rule speaks
    of the rows whose determinant occurs more than once, ``repeated_rows``, and needs at
    least ``min_repeated`` of all rows to show itself; ``breaking_rows`` are the fewest rows
    without which it holds throughout. Their share must also lie ``min_gain`` below what
    expecting the dependent's most frequent value everywhere would give. An empty
    determinant means that the dependent hardly varies. Null is a value like others.
    """
    rows, columns = df.count(), df.columns
    determined: dict[tuple[str, ...], set[str]] = {}
    identifying: list[set[str]] = []
    found = []
    by_chance = dict.fromkeys(columns, 1.0)
    for size in range(max_columns + 1):
        rules = []
        for of in combinations(columns, size):
            parts = [part for k in range(size) for part in combinations(of, k)]
            known = set().union(*(determined.get(part, set()) for part in parts))
            if not known & set(of) and not any(key <= set(of) for key in identifying):
                rules += [(of, c) for c in columns if c not in of and c not in known]
        measured = _measured(df, rules) if rules else []
        for (of, dependent), (repeated, breaking) in zip(rules, measured, strict=True):
            if repeated < max(1, min_repeated * rows):
                identifying.append(set(of))
            elif breaking <= max_breaking * repeated and breaking <= (1 - min_gain) * by_chance[dependent] * repeated:
                determined.setdefault(of, set()).add(dependent)
                found.append((list(of), dependent, repeated, breaking))
            if not of:
                by_chance[dependent] = breaking / max(1, repeated)
    return df.sparkSession.createDataFrame(found, RULES)
