"""Algorithms on a directed graph given as ``links`` from ``src`` to ``dst``, with node ids of any orderable type.

None has a depth limit, and all terminate on cyclic graphs. Instead of following one link per
iteration, they self-join the walks found so far (path doubling), so a depth of ``d`` takes about
``log2(d)`` iterations. Each is checkpointed to shared storage, so a lost executor costs at most one iteration.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.skew import lookup
from termlake.workspace import (
    MAX_BROADCAST_ROWS,
    ScratchStorage,
    run_concurrently,
    materialize,
    read_combined,
    save_scratch,
)

# Walks are doubled only while that is guaranteed to produce at most this many rows per link. Otherwise
# they keep their length, which takes more iterations but gives the same result in linear space.
MAX_WALKS_PER_LINK = 4

# Maximum number of iterations a search runs with walks that it cannot double.
MAX_EQUAL_STRIDES = 4

# Compact the results of this many iterations into one, so that a long search does not accumulate files.
MAX_LAYERS = 8


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes where ``src`` reaches ``dst``, with the minimum hop count as ``distance``.

    Once all paths up to some radius are known, each path up to twice as long consists of a path of
    exactly that radius (the frontier) followed by a known path.
    """
    layers = [
        save_scratch(
            links.filter("src <> dst").selectExpr("src", "dst", "1 AS distance")
        )
    ]
    frontier = paths_to_compare = paths = layers[0].rows
    while True:
        prefixes = frontier.selectExpr("src", "dst AS via", "distance AS radius")
        extended = lookup(
            prefixes, paths.withColumnRenamed("src", "via"), "via"
        ).filter("src <> dst")
        new_paths = (
            extended.selectExpr("src", "dst", "radius + distance AS distance", "radius")
            .unionByName(paths_to_compare, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(F.expr("min(distance) AS distance"), F.expr("max(radius) AS radius"))
            .filter("distance > radius")
        )
        layer = save_scratch(new_paths, on_rim="count_if(distance = 2 * radius)")
        layers.append(layer)
        paths_to_compare = paths = read_combined(layers)
        if not layer.figures["on_rim"]:
            return paths
        frontier = layer.rows.filter("distance = 2 * radius")
        if layer.figures["on_rim"] <= MAX_BROADCAST_ROWS:
            # The last iterations extend only a few long paths, so broadcast them to avoid shuffling the rest.
            frontier = F.broadcast(frontier)
            paths_to_compare = paths.join(frontier, "src", "left_semi")


def _find_junctions(walks: DataFrame) -> DataFrame:
    """Find the nodes where one walk ends and another starts, with in-degree times out-degree as ``pairings``."""
    ends = walks.selectExpr(
        "inline(array((src AS node, 0L, 1L), (dst AS node, 1L, 0L))) AS (node, ending, starting)"
    )
    return (
        ends.groupBy("node")
        .agg(F.expr("double(sum(ending)) * sum(starting) AS pairings"))
        .filter("pairings > 0")
    )


def _can_double_walks(walks: DataFrame, link_count: int) -> bool:
    join_size = (
        _find_junctions(walks).selectExpr("coalesce(sum(pairings), 0)").first()[0]
    )
    return join_size <= MAX_WALKS_PER_LINK * link_count


def _double_walks(walks: DataFrame) -> DataFrame:
    joined = lookup(
        walks.selectExpr("src", "dst AS via"),
        walks.selectExpr("src AS via", "dst"),
        "via",
    )
    return joined.select("src", "dst").distinct()


def _try_double_walks(walks: ScratchStorage, link_count: int) -> ScratchStorage:
    """Return walks of twice the length if they fit the size limit, otherwise ``walks`` unchanged."""
    return (
        save_scratch(_double_walks(walks.rows))
        if _can_double_walks(walks.rows, link_count)
        else walks
    )


def shortest_paths_from(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Like ``shortest_paths``, but only from ``sources`` (a ``node`` column), each of which also reaches itself.

    Once all distances below some bound are known, extending the paths that end within one stride of it by
    walks of exactly that stride advances the bound by one stride. If fan-out prevents doubling the walks and
    the search does not finish soon, a final iteration completes it using the shortest paths over whole strides.
    """
    layer, walks = run_concurrently(
        links.sparkSession,
        partial(
            save_scratch,
            sources.distinct().selectExpr(
                "node AS src", "node AS dst", "0 AS distance"
            ),
        ),
        partial(save_scratch, links.select("src", "dst")),
    )
    layers = [layer]
    link_count = walks.count
    distance_bound = 1
    stride = 1
    is_final = False
    while layer.count and walks.count and not is_final:
        is_final = distance_bound > MAX_EQUAL_STRIDES * stride
        stride_paths = (
            shortest_paths(walks.rows)
            if is_final
            else walks.rows.withColumn("distance", F.lit(1))
        )
        known_paths = read_combined(layers)
        frontier = known_paths.filter(
            f"distance >= {distance_bound - stride}"
        ).withColumnRenamed("dst", "via")
        new_paths = (
            lookup(frontier, stride_paths.toDF("via", "dst", "strides"), "via")
            .selectExpr("src", "dst", f"distance + strides * {stride} AS distance")
            .union(known_paths)
            .groupBy("src", "dst")
            .agg(F.expr("min(distance) AS distance"))
            .filter(f"distance >= {distance_bound}")
        )
        layer, next_walks = run_concurrently(
            links.sparkSession,
            partial(save_scratch, new_paths),
            partial(_try_double_walks, walks, link_count),
        )
        layers.append(layer)
        distance_bound += stride
        if next_walks is not walks:
            walks.discard()
            walks, stride = next_walks, 2 * stride
    return read_combined(layers)


def compute_subtree_sums(links: DataFrame, values: DataFrame) -> DataFrame:
    """For each ``node``, sum the other columns of ``values`` over itself and all nodes that reach it.

    The links must form a forest: at most one outgoing link per node, and no cycles.
    """
    sums = [F.sum(name).alias(name) for name in values.columns if name != "node"]
    jumps, values = save_scratch(links.select("src", "dst")), values.groupBy(
        "node"
    ).agg(*sums)
    while jumps.count:
        propagated = (
            lookup(values, jumps.rows.toDF("node", "dst"), "node")
            .withColumn("node", F.col("dst"))
            .drop("dst")
        )
        values, jumps = run_concurrently(
            links.sparkSession,
            partial(
                materialize, values.unionByName(propagated).groupBy("node").agg(*sums)
            ),
            partial(save_scratch, _double_walks(jumps.rows)),
        )
    return values


def _select_best_walks(walks: DataFrame) -> DataFrame:
    """For each ``src``, keep its lowest-cost walks to a target, or all its walks if it has none; one per ``dst``.

    Uses an aggregation and a join instead of a ranking window, so that a skewed node can be split across tasks.
    """
    columns = ["src", "dst", "distance", "arrived"]
    if "path" in walks.columns:
        deduplicated = walks.groupBy(*columns).agg(F.expr("min(path) AS path"))
        with_cost = deduplicated.selectExpr(
            "*", "(NOT arrived, distance, if(arrived, path, NULL)) AS cost"
        )
    else:
        deduplicated = walks.select(*columns).distinct()
        with_cost = deduplicated.selectExpr(
            "*", "if(arrived, 0, shiftleft(1L, 32)) + distance AS cost"
        )
    min_costs = with_cost.groupBy("src").agg(F.expr("min(cost) AS cost"))
    return lookup(with_cost, min_costs, ["src", "cost"], "left_semi").select(
        *deduplicated.columns
    )


def _extend_walks(walks: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each walk with every walk in ``suffixes`` that starts where it ends."""
    exprs = ["src", "next.dst", "distance + next.distance AS distance", "next.arrived"]
    if "path" in walks.columns:
        exprs.append("concat(next.path, path) AS path")
    return lookup(
        walks,
        suffixes.selectExpr("src AS dst", "struct(* EXCEPT (src)) AS next"),
        "dst",
    ).selectExpr(*exprs)


def find_nearest_targets(
    links: DataFrame, targets: DataFrame, with_paths: bool = False
) -> DataFrame:
    """For each node, find all the ``targets`` (a ``node`` column) that it reaches in the fewest hops.

    Returns ``node``, ``target`` and ``distance``; a target is its own nearest target. ``with_paths``
    keeps only the smallest of a node's shortest paths, as a ``path`` from the target to the node.

    An unresolved node keeps all its walks of the current length. It is resolved as soon as one of
    them ends at a resolved node, and otherwise doubles them. Nodes with no incoming links, which
    make up most of a hierarchy, are excluded from the loop and resolved in a single final step.
    """
    path = ["array(src) AS path"] if with_paths else []
    target_walks = targets.toDF("src").selectExpr(
        "src", "src AS dst", "0 AS distance", "true AS arrived", *path
    )
    links = materialize(lookup(links, targets.toDF("src"), "src", "left_anti"))
    hops = links.selectExpr("src", "dst", "1 AS distance", "false AS arrived", *path)
    internal_hops = lookup(
        hops, links.selectExpr("dst AS src").distinct(), "src", "left_semi"
    )

    def save_best_walks(candidates: DataFrame) -> ScratchStorage:
        return save_scratch(_select_best_walks(candidates), arrived="count_if(arrived)")

    walks = save_best_walks(
        internal_hops.union(_extend_walks(internal_hops, target_walks))
    )
    link_count = walks.count
    layers = [walks]
    resolved = walks.rows.filter("arrived")
    while 0 < walks.figures["arrived"] < walks.count:
        unresolved = walks.rows.filter("NOT arrived")
        if _can_double_walks(unresolved, link_count):
            walks = save_best_walks(
                _extend_walks(unresolved, resolved.union(unresolved))
            )
        else:
            walks = save_best_walks(
                _extend_walks(unresolved, resolved).union(unresolved)
            )
        if len(layers) == MAX_LAYERS:
            compacted = save_scratch(resolved)
            for layer in layers:
                layer.discard()
            layers = [compacted]
        layers.append(walks)
        resolved = read_combined(layers).filter("arrived")
    nearest = _select_best_walks(
        _extend_walks(hops, resolved.union(target_walks))
    ).union(target_walks)
    return nearest.drop("arrived").withColumnsRenamed({"src": "node", "dst": "target"})


def aggregate_reachable(
    links: DataFrame, values: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """For each ``node`` in ``values``, merge its values with those of all nodes that it reaches.

    ``merge`` receives a node's own row (``own`` is true) together with rows from reachable nodes. It
    returns one row per node with the columns of ``values`` and a ``changed`` flag. It must be
    order-independent and idempotent, like a minimum or a union of sketches.
    """
    walks, previous_state = save_scratch(links), None
    link_count = walks.count
    while walks.count:
        messages = lookup(
            walks.rows, values.withColumnRenamed("node", "dst"), "dst"
        ).withColumnRenamed("src", "node")
        merged = merge(
            values.selectExpr("*", "true AS own").union(
                messages.selectExpr(*values.columns, "false")
            )
        )
        state, next_walks = run_concurrently(
            values.sparkSession,
            partial(save_scratch, merged, changed="count_if(changed)"),
            partial(_try_double_walks, walks, link_count),
        )
        if previous_state:
            previous_state.discard()
        if walks is not next_walks:
            walks.discard()
        values = state.rows.select(*values.columns)
        previous_state = state
        walks = next_walks
        if not state.figures["changed"]:
            break
    return values


def extremes(rows: DataFrame, **choose: str) -> DataFrame:
    """Take the 'min' or 'max' of each named column per node. For use as ``merge`` in ``aggregate_reachable``."""
    unchanged = " AND ".join(
        f"{agg}({name}) <=> {agg}(if(own, {name}, NULL))"
        for name, agg in choose.items()
    )
    agg_exprs = (F.expr(f"{agg}({name}) AS {name}") for name, agg in choose.items())
    return rows.groupBy("node").agg(*agg_exprs, F.expr(f"NOT ({unchanged}) AS changed"))


def induced_subgraph(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the links with both endpoints in the ``node`` column of ``nodes``."""
    for endpoint in ("src", "dst"):
        links = lookup(
            links, nodes.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
        ).select(*links.columns)
    return links


def find_cycle_candidates(links: ScratchStorage) -> DataFrame:
    """Return a small superset of the nodes that lie on cycles.

    A node on a cycle starts and ends walks of every length. Other nodes are pruned as the walks get
    longer, until an iteration prunes none or fan-out has prevented doubling for several iterations.
    """
    walks = links.rows
    node_count = None
    skipped_doublings = 0
    while True:
        nodes = save_scratch(_find_junctions(walks), pairings="sum(pairings)")
        if nodes.count in (0, node_count) or skipped_doublings == MAX_EQUAL_STRIDES:
            return nodes.rows
        can_double = nodes.figures["pairings"] <= MAX_WALKS_PER_LINK * links.count
        skipped_doublings += not can_double
        walks = materialize(
            induced_subgraph(_double_walks(walks) if can_double else walks, nodes.rows)
        )
        node_count = nodes.count


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return the nodes on cycles of two or more links, each labelled with the smallest node of its ``component``.

    Each node is labelled with the smallest node that it reaches and the smallest that reaches it. If
    these are equal, that node is the component id. Any other component lies among nodes that share
    both labels, so only the links between such nodes are processed in the next iteration.
    """
    non_self_links = save_scratch(links.filter("src <> dst").select("src", "dst"))
    remaining = materialize(
        induced_subgraph(non_self_links.rows, find_cycle_candidates(non_self_links))
    )
    components = []
    while True:
        labels = _min_reachable_both_directions(remaining)
        labelled = lookup(
            lookup(remaining, labels.toDF("src", "own"), "src"),
            labels.toDF("dst", "other"),
            "dst",
        )
        matched = labelled.filter("own = other").selectExpr(
            "src", "dst", "own.ahead", "own.ahead = own.behind AS named"
        )
        candidates = save_scratch(matched, unnamed="count_if(NOT named)")
        components.append(
            candidates.rows.filter("named").selectExpr(
                "src AS node", "ahead AS component"
            )
        )
        if not candidates.figures["unnamed"]:
            return reduce(DataFrame.union, components).distinct()
        remaining = candidates.rows.filter("NOT named").select("src", "dst")


def _min_reachable_both_directions(links: DataFrame) -> DataFrame:
    """Find each node's smallest reachable node in the graph (``ahead``) and its reverse (``behind``) in one run."""
    both_graphs = links.selectExpr(
        """inline(array(
               ((true AS forward, src AS id) AS src, (true AS forward, dst AS id) AS dst),
               ((false AS forward, dst AS id) AS src, (false AS forward, src AS id) AS dst)))"""
    )
    nodes = both_graphs.selectExpr("explode(array(src, dst)) AS node").distinct()
    smallest = aggregate_reachable(
        both_graphs,
        nodes.selectExpr("node", "node.id AS smallest"),
        partial(extremes, smallest="min"),
    )
    return smallest.groupBy("node.id").agg(
        F.expr(
            "(min(if(node.forward, smallest, NULL)) AS ahead, min(if(node.forward, NULL, smallest)) AS behind)"
        )
    )


def _follow(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each value of ``column`` with its ``component`` in ``pointers``, leaving unmatched values unchanged."""
    joined = lookup(
        rows,
        pointers.selectExpr(f"node AS {column}", "component AS ahead"),
        column,
        "left",
    )
    return joined.withColumn(column, F.expr(f"coalesce(ahead, {column})")).select(
        *rows.columns
    )


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, shortening chains by a factor of four per iteration."""
    current = save_scratch(pointers)
    while True:
        parents = current.rows.select("node", "component")
        three_hops = _follow(
            _follow(parents, "component", parents), "component", parents
        )
        four_hops = _follow(
            three_hops.selectExpr("*", "component AS before"), "component", parents
        )
        compressed = save_scratch(four_hops, moving="count_if(component <> before)")
        current.discard()
        current = compressed
        if not compressed.figures["moving"]:
            return compressed.rows.select("node", "component")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its weakly connected ``component``.

    The smallest node of each component is omitted. In each iteration every node attaches to its
    smallest neighbour and the resulting trees are contracted to their roots, which at least halves
    the number of linked nodes every two iterations.
    """

    def normalize_links(rows: DataFrame) -> DataFrame:
        return rows.filter("src <> dst").selectExpr(
            "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )

    levels = []
    remaining = save_scratch(normalize_links(links))
    while remaining.count or not levels:
        roots = _compress_paths(
            remaining.rows.groupBy(F.col("src").alias("node")).agg(
                F.expr("min(dst) AS component")
            )
        )
        levels.append(roots)
        contracted = save_scratch(
            normalize_links(
                _follow(_follow(remaining.rows, "src", roots), "dst", roots)
            ).distinct()
        )
        remaining.discard()
        remaining = contracted

    def propagate_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        return materialize(_follow(fine, "component", coarse).union(coarse))

    return reduce(propagate_labels, reversed(levels))
