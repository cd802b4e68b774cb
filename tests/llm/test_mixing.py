from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, shiftrightunsigned, xxhash64
from grantlens.llm.mixing import Mixture, mix_sources
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    with_clashing_columns,
)

HALVES = Mixture({"lang": {}, "source": {}})


def test_unused_budget_is_redistributed_to_siblings_before_ancestors():
    sizes = {("en", "a"): 10, ("en", "b"): 1000, ("de", "a"): 1000, ("de", "b"): 1000}
    assert list(HALVES.budgets(sizes, 400).values()) == [10, 190, 100, 100]
    assert list(HALVES.budgets(sizes | {("en", "b"): 50}, 400).values()) == [
        10,
        50,
        170,
        170,
    ]


def test_budgets_respect_overrides_zero_weights_and_max_epochs():
    mixture = Mixture(
        {"lang": {"en": 3, "xx": 0}, "source": {}},
        overrides={("en", "a"): 2},
        max_epochs=2.5,
    )
    sizes = {("en", "a"): 1000, ("en", "b"): 1000, (None, "a"): 20, ("xx", "a"): 1000}
    assert list(mixture.budgets(sizes, 950).values()) == [600, 300, 50, 0]
    with pytest.raises(ValueError):
        Mixture({"lang": {"en": -1}})


@settings(deadline=None)
@given(
    st.dictionaries(st.tuples(*[st.sampled_from("abc")] * 2), st.integers(0, 50)),
    st.integers(0, 400),
)
def test_budget_is_fully_allocated_up_to_leaf_capacity(sizes, total):
    budgets = Mixture({"lang": {"a": 0.3}, "source": {"b": 7}}).budgets(sizes, total)
    assert sum(budgets.values()) == min(total, sum(sizes.values()))
    assert all(0 <= budgets[leaf] <= sizes[leaf] for leaf in sizes)


def test_each_leaf_is_sampled_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = random.Random(4)
    leaves = [("en", "big")] * 12 + [
        ("en", "small"),
        ("de", "big"),
        ("de", "big"),
        (None, None),
    ]
    rows = [
        (doc_id, "x" * rng.randint(1, 40), *rng.choice(leaves)) for doc_id in range(600)
    ]
    mixture = Mixture({"lang": {"en": 2}, "source": {}}, max_epochs=3)
    docs_df = documents(spark, rows, partitions=5)
    ranks = (
        shiftrightunsigned(xxhash64(lit(9), lit(epoch).cast("long"), "doc_id"), 2)
        for epoch in range(3)
    )
    rows_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("ranks", array(*ranks)).collect():
        rows_by_leaf[row.lang, row.source].append(row)

    expected = []
    sizes = {
        leaf: sum(row.n_chars for row in leaf_rows)
        for leaf, leaf_rows in rows_by_leaf.items()
    }
    for leaf, remaining_budget in mixture.budgets(sizes, 9_000).items():
        ordered_rows = (
            (epoch, row)
            for epoch in count()
            for row in sorted(rows_by_leaf[leaf], key=lambda row: row.ranks[epoch])
        )
        while remaining_budget > 0:
            epoch, row = next(ordered_rows)
            expected.append((row.doc_id, epoch, row.ranks[epoch]))
            remaining_budget -= row.n_chars
    mixed_df = mix_sources(
        docs_df, mixture, col("n_chars"), budget=9_000, seed=9
    ).select("doc_id", "epoch", "rank")
    assert sort_rows(mixed_df.collect()) == sort_rows(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_full_epoch_preserves_all_edge_case_rows_and_columns(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    mixed_df = mix_sources(docs_df, HALVES, col("n_chars"))
    assert sort_rows(mixed_df.drop("epoch", "rank").collect()) == sort_rows(
        docs_df.collect()
    )


def test_rows_with_same_id_are_sampled_together(spark):
    docs_df = documents(spark, [(doc_id // 2, "12345") for doc_id in range(40)])
    counts_by_id = Counter(
        row.doc_id
        for row in mix_sources(docs_df, HALVES, col("n_chars"), budget=55).collect()
    )
    assert list(counts_by_id.values()) == [2] * 6


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(documents(spark, []), HALVES, col("n_chars"), budget=10).collect()
        == []
    )
