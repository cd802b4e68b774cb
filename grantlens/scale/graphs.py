"""Graph algorithms as iterative joins and aggregations. Edges have the columns `src` and `dst`.

None of them limits the traversal depth. State is checkpointed every few supersteps, which truncates
the lineage and lets a job recover from executor loss. Messages are aggregated before the shuffle,
and a high-degree node is split like any skewed join key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from grantlens.scale.execution import materialize, materialize_as_parquet, union_all
from grantlens.scale.joins import flag_matches, lookup

STEPS_PER_CHECKPOINT = 4
TRIMMING_STEPS = 6
DRAWS_PER_PASS = 3
CHECKPOINTS_BEFORE_SHORTCUTS = 4
# On a cycle, shortcuts could double indefinitely. Past this limit, the search continues without new ones.
SHORTCUT_DOUBLINGS = 24
MAX_SETTLED_PARTS = 8

Step = Callable[[DataFrame], DataFrame]


def _build_superstep(
    arcs: DataFrame,
    received: Sequence[Column],
    sends: Column | None = None,
    per: Sequence[Column | str] = (),
) -> Step:
    """Build a superstep that sends state rows matching `sends` along `arcs` and aggregates them per `node`.

    The arcs should be backed by tables from `materialize_as_parquet`. The join is null-safe for the
    same reason as in `lookup`.
    """
    join_conditions = [
        col("node").eqNullSafe(col("src")),
        *([] if sends is None else [sends]),
    ]
    receiver = col("dst").alias("node")
    return (
        lambda state: state.join(arcs, join_conditions)
        .groupBy(*per, receiver)
        .agg(*received)
    )


def _advance(
    state: DataFrame, step: Step, steps: int = STEPS_PER_CHECKPOINT
) -> DataFrame:
    for _ in range(steps):
        state = step(state)
    return materialize(state)


def _iterate_until_converged(
    state: DataFrame, arcs: DataFrame, build_step: Callable[[DataFrame], Step]
) -> DataFrame:
    """Run supersteps over `arcs` until no row is marked as `changed`."""
    for step in _generate_steps(arcs, build_step):
        state = _advance(state, step)
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def _run_frontier_search(
    sources: DataFrame,
    arcs: DataFrame,
    build_step: Callable[[DataFrame], Step],
    build_visited_filter: Callable[[DataFrame], Step],
) -> DataFrame:
    """Like `_iterate_until_converged`, for rows that track their `hops` from `sources`.

    After n supersteps, rows with fewer hops are final and have been propagated to their neighbours.
    They leave the frontier at each checkpoint, and later supersteps only look them up, through
    `build_visited_filter`, to avoid revisiting them.
    """
    state = sources.withColumns({"hops": lit(0).cast("long"), "changed": lit(True)})
    settled = []
    for checkpoint_count, step in enumerate(_generate_steps(arcs, build_step), start=1):
        state = _advance(
            state,
            (
                _compose_steps(step, build_visited_filter(union_all(settled)))
                if settled
                else step
            ),
        )
        if state.filter("changed").isEmpty():
            return union_all([*settled, state]).drop("changed")
        is_final = col("hops") < checkpoint_count * STEPS_PER_CHECKPOINT
        state, settled = state.filter(~is_final), [*settled, state.filter(is_final)]
        if len(settled) > MAX_SETTLED_PARTS:
            settled = [materialize_as_parquet(union_all(settled))]


def _compose_steps(first: Step, second: Step) -> Step:
    return lambda state: second(first(state))


def _generate_steps(
    arcs: DataFrame, build_step: Callable[[DataFrame], Step]
) -> Iterator[Step]:
    """Yield the superstep to run in each checkpoint interval, indefinitely.

    An arc's `length` is 1 for a forward edge, -1 for a reverse edge and 0 for a self-loop. A long-running
    search gets shortcuts of doubling length, so an unbranched chain of n nodes takes about log n supersteps.
    """
    arcs = materialize_as_parquet(arcs)
    step = build_step(arcs)
    shortcut_steps = map(build_step, _generate_shortcut_arcs(arcs))
    for checkpoint_count in count(1):
        yield step
        if checkpoint_count >= CHECKPOINTS_BEFORE_SHORTCUTS:
            step = next(shortcut_steps, step)


def _generate_shortcut_arcs(arcs: DataFrame) -> Iterator[DataFrame]:
    """Yield `arcs` plus a shortcut for each unbranched path of 2 edges, then also of 4, 8 and so on.

    Only long chains contain long unbranched paths, so path doubling adds few arcs to other graphs.
    """
    length = col("length")
    sole_predecessor = when(F.count("*") == 1, F.min("src")).alias("src")
    paths = (
        arcs.filter(length != 0).groupBy("dst", "length").agg(sole_predecessor).dropna()
    )
    for _ in range(SHORTCUT_DOUBLINGS):
        second_halves, first_halves = (
            paths.withColumnRenamed(endpoint, "middle") for endpoint in ("src", "dst")
        )
        joined = lookup(second_halves, first_halves, ["middle", "length"])
        paths = materialize_as_parquet(
            joined.select("src", "dst", (length * 2).alias("length"))
        )
        if paths.isEmpty():
            return
        arcs = arcs.unionByName(paths)
        yield arcs


def _find_components_by_node_id(
    edges: DataFrame, find_components: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Run `find_components` on numeric node IDs, which are much cheaper to sort and shuffle than node names."""
    node_ids = assign_node_ids(edges)
    labelled = find_components(
        materialize_as_parquet(_relabel_edges(edges, node_ids)),
        node_ids.select(col("number").alias("node")),
    )
    return node_ids.join(labelled.withColumnRenamed("node", "number"), "number").drop(
        "number"
    )


def assign_node_ids(edges: DataFrame) -> DataFrame:
    """Return a table that maps every `node` in `edges` to a unique ID in the `number` column."""
    return materialize_as_parquet(
        _get_nodes(edges).withColumn("number", monotonically_increasing_id())
    )


def encode_nodes(df: DataFrame, node_ids: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in `columns` with their IDs from `assign_node_ids`."""
    for column in columns:
        joined = lookup(df, node_ids.toDF(column, "node_number"), column)
        df = joined.withColumn(column, col("node_number")).drop("node_number")
    return df


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints and drop self-loops. `mapping` has two columns: the old label and the new one."""
    return encode_nodes(edges.select("src", "dst"), mapping, "src", "dst").filter(
        col("src") != col("dst")
    )


def _build_undirected_arcs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a forward and a reverse arc for each edge, and a self-loop for each node."""
    return (
        edges.select("src", "dst", lit(1).alias("length"))
        .union(edges.select("dst", "src", lit(-1)))
        .union(nodes.select("node", "node", lit(0)))
    )


def _random_priority(draw: int) -> Column:
    """Return a pseudo-random priority for each `node` ID, seeded by `draw` so no ID assignment is a worst case.

    Priorities never collide, because xxhash64 is one-to-one in its last 64-bit integer.
    """
    return xxhash64(lit(draw), "node")


def _component_label(draw: int, priority_col: str) -> Column:
    """Build a component's label from the draw that completed it and its highest priority in that draw."""
    return concat_ws("/", lit(draw), priority_col)


def _with_self_loops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return forward arcs plus zero-length self-loops, which carry a visited node's state to the next superstep."""
    self_loops = (
        edges.select("dst")
        .union(sources.select("node"))
        .distinct()
        .select("dst", "dst", lit(0))
    )
    return edges.select("src", "dst", lit(1).alias("length")).union(self_loops)


def breadth_first_search(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every `node` reachable from a `node` in `sources`, with the minimum number of `hops`.

    Other columns of `sources` are propagated: a node gets the smallest value among its nearest sources.
    """
    propagated_cols = [name for name in sources.columns if name != "node"]
    length = col("length")
    hops = col("hops") + length
    message = struct(hops, *propagated_cols) if propagated_cols else hops
    aggregations = (
        F.min(hops).alias("hops"),
        *(F.min(message)[name].alias(name) for name in propagated_cols),
        (~F.min(message).eqNullSafe(F.min(when(length == 0, message)))).alias(
            "changed"
        ),
    )

    def build_visited_filter(settled: DataFrame) -> Step:
        return lambda state: state.join(settled, "node", "anti")

    build_step = partial(
        _build_superstep, received=aggregations, sends=col("changed") | (length != 1)
    )
    return _run_frontier_search(
        sources, _with_self_loops(edges, sources), build_step, build_visited_filter
    )


def search_bit(search_id: Column) -> dict[str, Column]:
    """Map a search ID to the index of its 64-bit bitset (`pack`) and its mask within that bitset (`bit`)."""
    return {
        "pack": shiftright(search_id, 6),
        "bit": call_function("shiftleft", lit(1).cast("long"), search_id % 64),
    }


def batched_breadth_first_search(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run an independent BFS from the `node`s of each `search_bit` in `sources`.

    Each row holds a bitmask of the `searches` in a `pack` that first reach `node` after `hops`. Up to
    64 searches that traverse the same part of the graph can therefore share rows (Then et al. 2014).
    """
    length = col("length")
    searches = col("searches")
    earlier_hops_window = (
        Window.partitionBy("pack", "node")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def clear_search_bits(mask: Column) -> Column:
        return searches.bitwiseAND(bitwise_not(coalesce(mask, lit(0))))

    def build_step(arcs: DataFrame) -> Step:
        aggregations = bit_or(searches).alias("searches"), bit_or(
            when(length == 0, searches)
        ).alias("before")
        group_keys = "pack", (col("hops") + length).alias("hops")
        propagate = _build_superstep(
            arcs, aggregations, col("changed") | (length != 1), group_keys
        )
        return lambda state: (
            propagate(state)
            .withColumn(
                "searches",
                clear_search_bits(bit_or(searches).over(earlier_hops_window)),
            )
            .filter(searches != 0)
            .select(
                "pack",
                "node",
                "hops",
                searches,
                (clear_search_bits(col("before")) != 0).alias("changed"),
            )
        )

    def build_visited_filter(settled: DataFrame) -> Step:
        visited = materialize_as_parquet(
            settled.groupBy("pack", "node").agg(bit_or(searches).alias("visited"))
        )
        return lambda state: (
            state.join(visited, ["pack", "node"], "left")
            .withColumn("searches", clear_search_bits(col("visited")))
            .filter(searches != 0)
            .drop("visited")
        )

    packed_sources = sources.groupBy("pack", "node").agg(
        bit_or("bit").alias("searches")
    )
    return _run_frontier_search(
        packed_sources,
        _with_self_loops(edges, sources),
        build_step,
        build_visited_filter,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the materialized `edges` with its weakly connected `component`.

    Each pass contracts the nodes that share the same highest priority within a few hops. This shrinks
    even a long chain by a constant factor, so the number of passes is logarithmic.
    """
    return _find_components_by_node_id(edges, _merge_neighbourhoods)


def _merge_neighbourhoods(
    edges: DataFrame, nodes: DataFrame, draw: int = 0
) -> DataFrame:
    step = _build_superstep(
        _build_undirected_arcs(edges, nodes), [F.max("leader").alias("leader")]
    )
    leaders = _advance(nodes.withColumn("leader", _random_priority(draw)), step)
    contracted_edges = materialize_as_parquet(_relabel_edges(edges, leaders).distinct())
    if contracted_edges.isEmpty():
        return leaders.select(
            "node", _component_label(draw, "leader").alias("component")
        )

    merged = _merge_neighbourhoods(
        contracted_edges, _get_nodes(contracted_edges), draw + 1
    )
    component = coalesce("component", _component_label(draw, "leader")).alias(
        "component"
    )
    return lookup(
        leaders, merged.withColumnRenamed("node", "leader"), "leader", "left"
    ).select("node", component)


def strong_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their strongly connected `component`.

    Every `node` on a cycle of two or more of the materialized `edges` has a row; any other node
    may appear as a singleton component.

    Each pass draws a few random priorities per node and finds, for each draw, the maximum among every
    node's ancestors and among its descendants. Where the two match, the component is complete. An
    edge whose endpoints differ in any maximum is not on a cycle and is dropped. This splits the
    remaining graph into subgraphs that the next pass processes in parallel.
    """
    return _find_components_by_node_id(edges, _split_into_strong_components)


def _split_into_strong_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    subgraphs, components = _trim(links, nodes), []
    links = _filter_internal_edges(links, subgraphs)
    for first_draw in count(step=DRAWS_PER_PASS):
        draws = range(first_draw, first_draw + DRAWS_PER_PASS)
        max_priorities = _propagate_max_priorities(
            links, subgraphs.select("node"), draws
        )
        labels = (
            when(
                col(f"ancestor{n}") == col(f"descendant{n}"),
                _component_label(n, f"ancestor{n}"),
            )
            for n in draws
        )
        component = coalesce(*labels)
        components.append(
            max_priorities.select("node", component.alias("component")).dropna()
        )
        subgraphs = max_priorities.filter(component.isNull())
        links = _filter_internal_edges(links, subgraphs)
        if links.isEmpty():
            return union_all(components)


def _filter_internal_edges(links: DataFrame, pieces: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints are both `node`s in `pieces` and match on all its other columns."""
    src_nodes, dst_nodes = (
        pieces.withColumnRenamed("node", endpoint) for endpoint in ("src", "dst")
    )
    return materialize(
        lookup(lookup(links, src_nodes, "src"), dst_nodes, dst_nodes.columns).select(
            "src", "dst"
        )
    )


def _survives_trimming() -> Column:
    """Check whether a node received messages from itself, a predecessor and a successor."""
    length = col("length")
    return bool_or(length == 0) & bool_or(length == 1) & bool_or(length == -1)


def _trim(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `node`s left after a few rounds of removing sources and sinks. In most graphs, few remain."""
    step = _build_superstep(
        _build_undirected_arcs(links, nodes),
        [_survives_trimming().alias("alive")],
        sends=col("alive"),
    )
    return (
        _advance(nodes.withColumn("alive", lit(True)), step, TRIMMING_STEPS)
        .filter("alive")
        .select("node")
    )


def _propagate_max_priorities(
    links: DataFrame, nodes: DataFrame, draws: range
) -> DataFrame:
    """Compute each node's highest ancestor and descendant priority per draw N, as `ancestorN` and `descendantN`.

    A node counts as its own ancestor and descendant. Sources and sinks are still trimmed during propagation.
    """
    length = col("length")
    directions = {"ancestor": length >= 0, "descendant": length <= 0}
    initial_priorities, max_priorities = {}, {}
    for (direction, arc_filter), draw in product(directions.items(), draws):
        initial_priorities[f"{direction}{draw}"] = _random_priority(draw)
        max_priorities[f"{direction}{draw}"] = F.max(
            when(arc_filter, col(f"{direction}{draw}"))
        )

    has_increased = greatest(
        *(
            value > F.max(when(length == 0, col(name)))
            for name, value in max_priorities.items()
        )
    )
    flags = {
        "alive": _survives_trimming(),
        "changed": _survives_trimming() & has_increased,
    }
    aggregations = [
        value.alias(name) for name, value in (max_priorities | flags).items()
    ]
    state = nodes.withColumns({**initial_priorities, "alive": lit(True)})
    converged = _iterate_until_converged(
        state,
        _build_undirected_arcs(links, nodes),
        partial(_build_superstep, received=aggregations, sends=col("alive")),
    )
    return converged.filter("alive").drop("alive")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of every `node` in `edges`, which must also have a `weight` column.

    A dangling node (one without outgoing edges) distributes its score over all nodes. The total of
    those scores is held in a virtual node whose name is null: every contribution to a dangling node
    also goes to the virtual node, which has an arc to every node. An iteration is then one join and
    one sum, with no global aggregation in between.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    endpoints = edges.select("src", "weight").union(edges.select("dst", lit(0)))
    nodes = materialize(endpoints.groupBy("src").agg(F.sum("weight").alias("outflow")))
    dangling_nodes = nodes.filter(col("outflow") == 0).select(col("src").alias("dst"))
    uniform_share = 1 / max(nodes.count(), 1)
    virtual_node = lit(None)
    zero = lit(0.0)
    one_row = edges.sparkSession.range(1, numPartitions=1)

    # An arc contributes `share` of its source's score, plus a constant `base`.
    share = damping * col("weight") / col("outflow")
    edge_arcs = lookup(edges, nodes, "src").select(
        "src", "dst", share.alias("share"), zero.alias("base")
    )
    virtual_arcs = nodes.select(
        virtual_node,
        "src",
        lit(damping * uniform_share),
        lit((1 - damping) * uniform_share),
    )
    receivers = when(col("dead_end"), array("dst", virtual_node)).otherwise(
        array("dst")
    )
    arcs = materialize_as_parquet(
        flag_matches(edge_arcs.union(virtual_arcs), dangling_nodes, "dead_end")
        .select("src", explode(receivers).alias("dst"), "share", "base")
        .union(one_row.select(virtual_node, virtual_node, zero, zero))
        .groupBy("src", "dst")
        .agg(F.sum("share").alias("share"), F.sum("base").alias("base"))
    )

    step = _build_superstep(
        arcs, [F.sum(col("score") * col("share") + col("base")).alias("score")]
    )
    dangling_mass = dangling_nodes.agg(virtual_node, F.count("*") * uniform_share)
    scores = nodes.select(
        col("src").alias("node"), lit(uniform_share).alias("score")
    ).union(dangling_mass)
    for completed in range(0, iterations, STEPS_PER_CHECKPOINT):
        scores = _advance(
            scores, step, min(STEPS_PER_CHECKPOINT, iterations - completed)
        )
    return scores.filter(col("node").isNotNull())
