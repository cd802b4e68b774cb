from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from grantlens.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Policy,
    apply_policy,
    rule_ablation,
    compute_rule_metrics,
    rule_mask,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    sort_rows,
    with_clashing_columns,
    split_words,
)

# Each synthetic text fails only the rule named by its key.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(9, 1),
    "repeated_passages": f"{generate_text(20, 2)} {generate_text(6, 3)} {generate_text(6, 3)}",
    "many_symbols": generate_text(30, 4).replace(" ", "# "),
    "repeated_lines": "\n".join(f"menu\n{generate_text(8, seed)}" for seed in range(6)),
    "odd_word_length": " ".join(
        generate_text(4, seed).replace(" ", "") for seed in range(12)
    ),
    "mostly_capitals": generate_text(30, 5).upper(),
    "few_letters": " ".join(str(1000 + 37 * i) for i in range(30)),
    "mostly_bullets": "\n".join(f" - {generate_text(8, seed)}" for seed in range(5)),
    "truncated_lines": "\n".join(f"{generate_text(8, seed)}..." for seed in range(5)),
}


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_rule_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "A\n", "#\r\n", "\n", "😀\t", "ab", " "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    rows.append((300, "over and over " * 20_000))
    metrics = compute_rule_metrics(with_clashing_columns(documents(spark, rows)))
    assert sort_rows(row[:6] for row in metrics.collect()) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )
    assert not uses_python_udf(metrics)


def test_each_rule_sets_its_own_failure_bit(spark):
    boundary_text = (
        f"{generate_text(40, 6)} {generate_text(5, 7)} {generate_text(5, 7)}"
    )
    texts = [*FAILING_TEXT_BY_RULE.values(), generate_text(10, 8), boundary_text, None]
    metrics = (
        compute_rule_metrics(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert list(FAILING_TEXT_BY_RULE) == list(RULES)
    assert [row.failure_bits for row in metrics] == [
        *(1 << bit for bit in range(len(RULES))),
        0,
        0,
        1,
    ]


def test_policies_and_ablations_require_only_rule_metrics(spark):
    short, symbols, capitals = (
        rule_mask([name])
        for name in ("too_few_words", "many_symbols", "mostly_capitals")
    )
    failure_masks = [0, short, short | symbols, symbols, symbols | capitals, capitals]
    rows = [(10**i, mask) for i, mask in enumerate(failure_masks)]
    metrics = spark.createDataFrame(rows, "n_words long, failure_bits long")

    results = apply_policy(metrics, BASE_POLICY).collect()
    assert [row.kept for row in results] == [True, False, False, True, True, True]
    assert {row.policy_version for row in results} == {1}
    ablation = {
        row[0]: row[1:]
        for row in rule_ablation(
            metrics, Policy(7, ("too_few_words", "many_symbols"))
        ).collect()
    }
    assert ablation["too_few_words"] == (True, 2, 1, 10)
    assert ablation["many_symbols"] == (True, 3, 2, 11_000)
    assert ablation["mostly_capitals"] == (False, 2, 1, 100_000)
    assert ablation["few_letters"] == (False, 0, 0, 0)


def test_empty_input_returns_empty_results(spark):
    metrics = compute_rule_metrics(documents(spark, []))
    assert apply_policy(metrics).collect() == rule_ablation(metrics).collect() == []
