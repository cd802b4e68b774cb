"""Tests comparing graph algorithms with brute force on a random graph with a long chain, linked cycles and a hub."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from grantlens.plans.trust import external_blast_radius
from grantlens.scale import graphs
from grantlens.scale.execution import materialize
from tests.estate import Estate, allow, policy, role_arn
from tests.sessions import LARGE_DATA_CONF, estimated_size, create_session


def _generate_edges() -> list[tuple[str, str]]:
    rng = Random(5)
    random_edges = [
        (f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)
    ]
    chain = list(pairwise(f"c{i:02}" for i in range(22)))
    cycles = [
        edge
        for cycle in "abc"
        for edge in pairwise(f"r{cycle}{i % 4}" for i in range(5))
    ]
    bridges = [("ra0", "between"), ("between", "rb0"), ("rb2", "rc0")]
    hub_edges = [("hub", f"n{i}") for i in range(9)]
    return [
        *random_edges,
        *chain,
        *cycles,
        *bridges,
        *cycles,
        *hub_edges,
        ("alone", "alone"),
    ]


EDGES = _generate_edges()
NODES = sorted({node for edge in EDGES for node in edge})


def compute_distances(
    source: str, edges: list[tuple[str, str]] = EDGES
) -> dict[str, int]:
    distances = {source: 0}
    while frontier := {
        dst: distances[src] + 1
        for src, dst in edges
        if src in distances and dst not in distances
    }:
        distances |= frontier
    return distances


def group_by_label(labels_df) -> set[frozenset[str]]:
    members = defaultdict(set)
    for node, component in labels_df.collect():
        members[component].add(node)
    return set(map(frozenset, members.values()))


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(
        spark.createDataFrame(EDGES, "src string, dst string").coalesce(2)
    )


def test_bfs_finds_nearest_source(spark, edges):
    sources = ["c00", "n1", "n2", "ra1", "on no edge"]
    paths = [
        (node, hops, source)
        for source in sources
        for node, hops in compute_distances(source).items()
    ]
    expected = {min(path for path in paths if path[0] == node) for node, _, _ in paths}
    sources_df = spark.createDataFrame(
        [(name, name) for name in sources], "node string, origin string"
    )
    assert sorted(graphs.breadth_first_search(edges, sources_df).collect()) == sorted(
        expected
    )


def test_connected_components(edges):
    undirected = EDGES + [(dst, src) for src, dst in EDGES]
    assert group_by_label(graphs.connected_components(edges)) == {
        frozenset(compute_distances(node, undirected)) for node in NODES
    }


def test_strong_components(edges):
    reachable = {node: compute_distances(node) for node in NODES}
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in NODES
    }
    actual = group_by_label(graphs.strong_components(edges))
    assert {scc for scc in actual if len(scc) > 1} == {
        scc for scc in expected if len(scc) > 1
    }


@pytest.fixture
def checkpointed_states(monkeypatch):
    """Capture the state DataFrame at every graph traversal checkpoint during the test."""
    states, advance = [], graphs._advance
    monkeypatch.setattr(
        graphs, "_advance", lambda *args: states.append(advance(*args)) or states[-1]
    )
    return states


def test_bfs_on_long_chain_finds_shortcut_in_few_iterations(spark, checkpointed_states):
    edge_list = [
        *pairwise(f"{i:03}" for i in range(400)),
        ("150", "bypass"),
        ("bypass", "200"),
    ]
    chain_df = spark.createDataFrame(edge_list, "src string, dst string").coalesce(2)
    result_df = graphs.breadth_first_search(
        materialize(chain_df), spark.createDataFrame([("000",)], "node string")
    )
    assert dict(result_df.collect()) == compute_distances("000", edge_list)
    assert len(checkpointed_states) < 15


def test_bfs_prunes_settled_nodes_without_revisiting_them(spark, checkpointed_states):
    chain = ["hub", *(f"c{i}" for i in range(10))]
    edge_list = [
        *pairwise(chain),
        *(("hub", f"n{i}") for i in range(300)),
        *((node, "hub") for node in chain),
    ]
    edges_df = materialize(
        spark.createDataFrame(edge_list, "src string, dst string").coalesce(2)
    )
    result_df = graphs.breadth_first_search(
        edges_df, spark.createDataFrame([("hub",)], "node string")
    )
    assert sorted(result_df.collect()) == sorted(
        compute_distances("hub", edge_list).items()
    )
    assert [state.count() for state in checkpointed_states] == [305, 5, 3]


def test_batched_bfs_tracks_distances_per_search_on_cycle(spark):
    edge_list = [(str(i), str((i + 1) % 23)) for i in range(23)]
    sources = {0: "0", 1: "9", 64: "9"}
    edges_df = materialize(
        spark.createDataFrame(edge_list, "src string, dst string").coalesce(2)
    )
    sources_df = spark.createDataFrame(list(sources.items()), "number int, node string")
    sources_df = sources_df.withColumns(graphs.search_bit(col("number")))
    actual = [
        (search_id, row.node, row.hops)
        for row in graphs.batched_breadth_first_search(edges_df, sources_df).collect()
        for search_id in sources
        if row.pack == search_id // 64 and row.searches >> search_id % 64 & 1
    ]
    expected = [
        (search_id, *path)
        for search_id, source in sources.items()
        for path in compute_distances(source, edge_list).items()
    ]
    assert sorted(actual) == sorted(expected)


def test_strong_components_on_long_cycle_converge_in_few_iterations(
    spark, checkpointed_states
):
    cycle_df = spark.range(500, numPartitions=2).selectExpr(
        "id AS src", "(id + 1) % 500 AS dst"
    )
    assert group_by_label(graphs.strong_components(cycle_df)) == {frozenset(range(500))}
    assert len(checkpointed_states) < 15


@pytest.mark.parametrize(
    ("components", "nodes"),
    [(graphs.connected_components, 2000), (graphs.strong_components, 24)],
)
def test_size_estimates_stay_bounded_across_iterations(
    spark, checkpointed_states, components, nodes
):
    nodes_df = spark.range(nodes, numPartitions=2)
    back_edges_df = nodes_df.filter("id % 2 = 0").selectExpr("id + 1", "id")
    components(
        materialize(
            nodes_df.selectExpr("id AS src", "id + 1 AS dst").union(back_edges_df)
        )
    )
    assert len(checkpointed_states) > 3
    assert (
        max(estimated_size(state).bit_length() for state in checkpointed_states) < 5000
    )


def test_bfs_works_without_broadcast_joins(spark):
    session = create_session(spark, LARGE_DATA_CONF)
    edges_df = materialize(
        session.createDataFrame(EDGES, "src string, dst string").coalesce(2)
    )
    result_df = graphs.breadth_first_search(
        edges_df, session.createDataFrame([("hub",)], "node string")
    )
    assert dict(result_df.collect()) == compute_distances("hub")


def test_blast_radius_avoids_account_resource_cross_product_at_hub(
    spark, tmp_path, checkpointed_states
):
    estate = Estate()
    external_accounts = [str(i) for i in range(900, 930)]
    role_kind = ("iam", "Role")
    for account in external_accounts:
        estate.resource(role_arn(account), policy(allow(account)), kind=role_kind)
    estate.resource(
        role_arn("hub"),
        policy(allow(*map(role_arn, external_accounts))),
        kind=role_kind,
    )
    for i in range(200):
        estate.resource(
            f"bucket {i}", policy(allow(role_arn("hub"), "900" if i == 7 else "100"))
        )

    radii = {
        row.account_id: row[1:]
        for row in external_blast_radius(spark, estate.write(tmp_path)).collect()
    }
    assert radii == {
        account: (2 if account == "900" else 1, 202, 2, 2)
        for account in external_accounts
    }
    assert checkpointed_states[-1].count() == len(external_accounts) + 2


def test_blast_radius_batches_cohorts_over_shared_role_graph(
    spark, tmp_path, checkpointed_states
):
    estate, role_kind = Estate(), ("iam", "Role")
    role_edges = [
        (f"w{i}", f"w{(i * 7 + offset) % 60}")
        for i in range(60)
        for offset in range(1, 6)
    ]
    external_accounts = [str(i) for i in range(1000, 1150)]
    edge_list = role_edges + [
        (account, f"w{int(account) % 60}") for account in external_accounts
    ]
    for name in {node for edge in edge_list for node in edge}:
        principals = [role_arn(src) for src, dst in edge_list if dst == name] or [name]
        estate.resource(role_arn(name), policy(allow(*principals)), kind=role_kind)

    radii = {
        row.account_id: row[1:]
        for row in external_blast_radius(spark, estate.write(tmp_path)).collect()
    }
    distances = {
        account: compute_distances(account, edge_list) for account in external_accounts
    }
    assert radii == {
        account: (1, len(hops), len(hops), max(hops.values()))
        for account, hops in distances.items()
    }
    assert (
        max(state.count() for state in checkpointed_states)
        < len(external_accounts) * 60 / 10
    )


@pytest.mark.parametrize(
    "links", [EDGES, [("a", "b"), ("b", "a"), ("b", ""), ("", "a")]]
)
def test_page_rank_with_and_without_dangling_nodes(spark, links):
    weighted = [(src, dst, i % 3 + 1) for i, (src, dst) in enumerate(links)]
    out_weight = {
        node: sum(weight for src, _, weight in weighted if src == node)
        for edge in links
        for node in edge
    }
    scores = dict.fromkeys(out_weight, 1 / len(out_weight))
    for _ in range(5):
        contribs = dict.fromkeys(
            scores,
            sum(scores[node] for node in scores if not out_weight[node]) / len(scores),
        )
        for src, dst, weight in weighted:
            contribs[dst] += scores[src] * weight / out_weight[src]
        scores = {
            node: 0.3 / len(scores) + 0.7 * contrib
            for node, contrib in contribs.items()
        }

    ranks_df = graphs.page_rank(
        spark.createDataFrame(weighted, "src string, dst string, weight long"),
        5,
        damping=0.7,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores)
