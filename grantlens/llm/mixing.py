"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to its
siblings first, and only the remainder is returned to the ancestors. Each leaf then samples its
documents in a seeded order, reshuffled every epoch, until its budget is reached.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from grantlens.errors import InputError
from grantlens.llm.corpus import (
    join_lookup,
    configure_session,
    unique_column_name,
    store,
)
from grantlens.scale.joins import lookup

MAX_LEAVES = 200_000

_MAX_RANK = (1 << 62) - 1

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Mixture:
    """Target mixture weights. `levels` maps each hierarchy column, from the top down, to weights for its values.

    Weights are normalized over the siblings present in the data. `overrides` sets the weight of individual
    nodes by full path. Any other value, including null, gets `default_weight`. A leaf is read at most
    `max_epochs` times.
    """

    levels: Mapping[str, Mapping[str | None, float]]
    overrides: Mapping[Path, float] = field(default_factory=dict)
    default_weight: float = 1.0
    max_epochs: float = 1.0

    def __post_init__(self) -> None:
        weights = [
            weight
            for weight_map in (*self.levels.values(), self.overrides)
            for weight in weight_map.values()
        ]
        if not self.levels or min(self.default_weight, self.max_epochs, *weights) < 0:
            raise ValueError(
                "A mixture needs a level, and its weights and epochs must not be negative"
            )

    def weight(self, path: Path) -> Fraction:
        level_weights = list(self.levels.values())[len(path) - 1]
        return Fraction(
            str(
                self.overrides.get(
                    path, level_weights.get(path[-1], self.default_weight)
                )
            )
        )

    def budgets(self, sizes: Mapping[Path, int], total: int) -> dict[Path, int]:
        """Allocate a token budget to each leaf. The budgets sum to `total` if the leaves have enough capacity."""
        capacities = {
            leaf: math.floor(size * Fraction(str(self.max_epochs)))
            for leaf, size in sizes.items()
            if all(self.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
        }
        return dict.fromkeys(sizes, 0) | self._share(total, capacities, depth=1)

    def _share(
        self, budget: int, capacities: Mapping[Path, int], depth: int
    ) -> dict[Path, int]:
        if depth > len(self.levels):
            return dict.fromkeys(capacities, budget)
        children: dict[Path, dict[Path, int]] = defaultdict(dict)
        for leaf, capacity in capacities.items():
            children[leaf[:depth]][leaf] = capacity

        # Allocate in ascending order of capacity per unit weight so that later children absorb any shortfall.
        child_stats = [
            (sum(leaves.values()), self.weight(child), child)
            for child, leaves in children.items()
        ]
        budgets = {}
        remaining_weight = sum(weight for _, weight, _ in child_stats)
        for capacity, weight, child in sorted(
            child_stats, key=lambda stats: (stats[0] / stats[1], str(stats[2]))
        ):
            allocation = min(capacity, math.ceil(budget * weight / remaining_weight))
            budgets |= self._share(allocation, children[child], depth + 1)
            budget = budget - allocation
            remaining_weight = remaining_weight - weight
        return budgets


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column,
    budget: int | None = None,
    share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample whole documents to reach `budget` tokens, which defaults to `share` of the corpus's total `tokens`.

    A document appears once per `epoch` that samples it, with its `rank` in that epoch's order. Each leaf
    stops at the first document that reaches its budget. This cutoff is found without sorting or
    collecting the leaf.

    Null is treated as an ordinary level value, and null or negative `tokens` count as zero. Rows with the
    same `doc_id`, including null, tie in rank and are kept or dropped together. Existing `epoch` and
    `rank` columns are replaced; others are preserved. Empty input yields an empty result. More than
    `MAX_LEAVES` leaves raises `InputError`.
    """
    spark = configure_session(docs.sparkSession)
    leaf_key = to_json(array(*(col(level).cast("string") for level in mixture.levels)))
    doc_sizes = store(
        docs.select(
            leaf_key.alias("leaf"),
            "doc_id",
            greatest(tokens.cast("long"), lit(0)).alias("tokens"),
        )
    )
    plan = spark.createDataFrame(_plan_leaves(doc_sizes, mixture, budget, share))

    def hash_rank(epoch_col: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), epoch_col, "doc_id"), 2)

    ranked = lookup(doc_sizes, plan, "leaf").withColumn(
        "rank", hash_rank("full_epochs")
    )
    cutoffs = plan.join(_cutoff_ranks(ranked), "leaf", "left")
    cutoff_col = unique_column_name(docs, "stop")
    full_epochs = col(cutoff_col)["full_epochs"]
    last_rank = col(cutoff_col)["last_rank"]
    return (
        join_lookup(
            docs,
            leaf_key,
            store(
                cutoffs.select(
                    "leaf", struct("full_epochs", "last_rank").alias(cutoff_col)
                )
            ),
        )
        .withColumn("epoch", explode(sequence(lit(0).cast("long"), full_epochs)))
        .withColumn("rank", hash_rank("epoch"))
        .filter((col("epoch") < full_epochs) | (col("rank") <= last_rank))
        .drop(cutoff_col)
    )


def _plan_leaves(
    doc_sizes: DataFrame, mixture: Mixture, budget: int | None, share: float
) -> pa.Table:
    """Compute each leaf's full epochs, token budget for the final partial epoch (`wanted`), and rank slice width.

    A leaf with n documents is split into sqrt(n) slices of about sqrt(n) documents each.
    """
    leaves = (
        doc_sizes.groupBy("leaf")
        .agg(F.sum("tokens"), count("*"))
        .orderBy("leaf")
        .limit(MAX_LEAVES + 1)
        .collect()
    )
    if len(leaves) > MAX_LEAVES:
        raise InputError(
            f"The levels {', '.join(mixture.levels)} form over {MAX_LEAVES} leaves; use coarser ones"
        )
    sizes = {tuple(json.loads(leaf_key)): size for leaf_key, size, _ in leaves}
    budgets = mixture.budgets(
        sizes, round(share * sum(sizes.values())) if budget is None else budget
    )
    schema = pa.schema(
        {
            "leaf": pa.string(),
            "full_epochs": pa.int64(),
            "wanted": pa.int64(),
            "width": pa.int64(),
        }
    )
    rows = (
        (
            leaf_key,
            *divmod(budgets[path], max(size, 1)),
            _MAX_RANK // math.isqrt(n_docs) + 1,
        )
        for path, (leaf_key, size, n_docs) in zip(sizes, leaves, strict=True)
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Find the rank at which each leaf reaches `wanted` tokens by locating the slice, then searching within it."""
    sliced = ranked.withColumn("slice", expr("rank div width"))
    cutoff_slices = lookup(
        sliced.drop("wanted"), _find_budget_cutoff(sliced, "slice"), ["leaf", "slice"]
    )
    return _find_budget_cutoff(cutoff_slices, "rank").select(
        "leaf", col("rank").alias("last_rank")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value where each leaf's cumulative tokens reach `wanted`, and the budget left for that value."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    return (
        df.groupBy("leaf", "wanted", order_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("wanted", col("wanted") - preceding_tokens)
        .filter(col("wanted").between(1, col("tokens")))
        .drop("tokens")
    )
