"""Named data-quality rules ("expectations") over DataFrames.

A rule is a name, a SQL predicate and an action: ``drop`` removes failing
rows, ``record`` keeps them and only counts. A NULL predicate counts as a
failure for both actions. Rules are plain Catalyst expressions, so a
``drop`` rule on a key (``x IS NOT NULL``) is pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DROP = "drop"
RECORD = "record"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = DROP

    def passes(self):
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"valid {column}", f"{column} IS NOT NULL", DROP)


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows that pass every ``drop`` rule; ``record`` rules keep all."""
    drops = [r.passes() for r in rules if r.action == DROP]
    if not drops:
        return df
    return df.filter(reduce(lambda a, b: a & b, drops))


def rule_counts(df: DataFrame, rules: list[Rule], table_name: str) -> DataFrame:
    """``(table_name, rule, action, passed, failed)`` for each rule.

    All rules are counted in one aggregation over ``df``; partial
    aggregation means only one row per task crosses the shuffle.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.passes()).alias(f"p{i}"))
        aggs.append(F.count_if(~r.passes()).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"p{i}").cast("bigint").alias("passed"),
            F.col(f"f{i}").cast("bigint").alias("failed"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*rows)))

