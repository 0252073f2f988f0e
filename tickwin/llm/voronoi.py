"""Exact set similarity join under the Jaccard distance metric.

Based on Jacox and Samet, "Metric space similarity joins" (TODS 2008), and Silva and Reed,
"Exploiting MapReduce-based similarity joins" (SIGMOD 2012). A region too large for one task is
partitioned by sampling pivots and assigning each member to the Voronoi cell of a nearest pivot.
Each cell becomes a region. So does each boundary between two cells, with replicas of the members
that the triangle inequality cannot prune; there, only pairs from opposite sides are compared. If a
boundary is still too large, its heavier side is partitioned into cells and its lighter side is
replicated into their windows. Each pair is therefore compared at most once. Once a region fits in
a task, the recursion continues locally (see ``region_join``).

Near-duplicates are roughly equidistant from any pivot and would cause skew in one cell. To avoid
this, each member is hashed to one of the pivots within a slack distance of the nearest, and the
windows are widened by that slack.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickwin.llm.arrays import with_memory_release
from tickwin.llm.region_join import INNER, JoinSettings, join_region
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize


def link_within_regions(
    sets: DataFrame, regions: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Link similar sets within disjoint regions, given as ``node`` and ``region``.

    ``sets`` must be materialized and have ``node``, ``size``, ``elements`` and ``weight`` (the
    number of rows a set represents). Returns ``node``, ``root`` (a connected node) and ``links``.
    These edges have the same connected components as the similarity graph, and each node's
    ``links`` sum to the total weight of its matches.
    """
    members = regions.select(
        "node", col("region").cast("string"), lit(INNER).alias("side")
    )
    leaves, pivot_links = [], []
    for depth in count():
        members = materialize(
            members.join(sets.select("node", "size"), "node"), "members"
        )
        active_regions = materialize(_find_active_regions(members, settings), "regions")
        leaf_regions = active_regions.filter("is_leaf")
        oversized_regions = active_regions.filter("NOT is_leaf")
        leaves.append(join_lookup(members, leaf_regions, ["region"], "left_semi"))
        if oversized_regions.isEmpty():
            break
        members_to_split = join_lookup(members, oversized_regions, ["region"])
        pivot_distances = materialize(
            _compute_pivot_distances(members_to_split, sets, settings),
            "pivot-distances",
        )
        pivot_links.append(_link_to_pivots(pivot_distances))
        members = _assign_subregions(pivot_distances, settings, depth)

    join_leaf = with_memory_release(lambda leaf: join_region(leaf, settings))
    leaf_links = (
        reduce(DataFrame.unionByName, leaves)
        .join(sets.drop("size"), "node")
        .groupBy("region")
        .applyInArrow(join_leaf, "node long, root long, links long")
    )
    return reduce(DataFrame.unionByName, pivot_links, leaf_links)


def _find_active_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return regions with candidate pairs, whether each fits in a task, and which side to split."""

    def estimate_load(side: int) -> Column:
        set_count = count_if(col("side") == side)
        element_count = F.sum(when(col("side") == side, col("size")))
        load = set_count / settings.leaf_sets + element_count / settings.leaf_elements
        return when(set_count > 1, load).otherwise(0)

    set_count = F.count("*")
    is_inner = F.max("side") == INNER
    fits_in_task = (set_count <= settings.leaf_sets) & (
        F.sum("size") <= settings.leaf_elements
    )
    return (
        members.groupBy("region")
        .agg(
            (fits_in_task | (set_count == 2)).alias("is_leaf"),
            when(estimate_load(1) > estimate_load(2), 1)
            .otherwise(2)
            .alias("heavier_side"),
            ((is_inner & (set_count > 1)) | (F.min("side") < F.max("side"))).alias(
                "has_pair"
            ),
        )
        .filter("has_pair")
    )


def _compute_pivot_distances(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Sample pivots per region and compute each member's Jaccard distance to them."""
    pivot_samples = [
        F.min(struct(xxhash64("region", "node", lit(cell)), "node"))["node"]
        for cell in range(settings.pivots)
    ]
    pivots = (
        members.groupBy("region")
        .agg(array(*pivot_samples).alias("drawn"))
        .select("region", posexplode("drawn").alias("cell", "node"))
        .join(sets, "node")
        .groupBy("region")
        .agg(collect_list(struct("cell", "node", "size", "elements")).alias("pivots"))
    )

    def add_overlap(pivot: Column) -> Column:
        intersection_size = size(array_intersect("elements", pivot.elements)).cast(
            "long"
        )
        return pivot.dropFields("elements").withField("shared", intersection_size)

    def add_distance(pivot: Column) -> Column:
        union_size = col("size") + pivot.size - pivot.shared
        is_linked = settings.is_link(pivot.shared, col("size"), pivot.size)
        return pivot.withField("distance", 1 - pivot.shared / union_size).withField(
            "linked", is_linked
        )

    member_sets = members.join(sets.select("node", "elements"), "node")
    distances = sort_array(transform(transform("pivots", add_overlap), add_distance))
    return join_lookup(member_sets, materialize(pivots, "pivots"), ["region"]).select(
        "region", "node", "side", "heavier_side", distances.alias("pivots")
    )


def _link_to_pivots(pivot_distances: DataFrame) -> DataFrame:
    roots = explode(F.filter("pivots", lambda pivot: pivot.linked)["node"])
    return pivot_distances.select(
        "node", roots.alias("root"), lit(0).cast("long").alias("links")
    )


def _assign_subregions(
    pivot_distances: DataFrame, settings: JoinSettings, depth: int
) -> DataFrame:
    """Assign each member to its cell and to every boundary whose window contains it.

    Assign x to pivot p and y to q, each within ``slack`` of its nearest. If x and y are linked,
    d(x, q) <= d(y, q) + r <= d(y, p) + slack + r <= d(x, p) + slack + 2r for the radius r. The
    slack grows with depth, so even a region that no pivot can separate is eventually split.
    """
    slack = settings.radius + depth / 10
    pivots = col("pivots")
    assigned = col("home")
    other = col("other")
    side = col("side")
    min_distance = array_min(pivots.distance)
    cells = pivots
    candidates = F.filter(pivots, lambda pivot: pivot.distance <= min_distance + slack)
    if not settings.count_links:
        # Members linked to a pivot form a separate cell, its metric ball. Any other member linked
        # to that pivot is already connected to them all, so it is excluded from the ball's windows.
        balls = transform(
            pivots, lambda pivot: pivot.withField("cell", -1 - pivot.cell)
        )
        linked_balls = F.filter(balls, lambda ball: ball.linked)
        cells = concat(pivots, balls)
        candidates = when(size(linked_balls) > 0, linked_balls).otherwise(candidates)

    candidate_index = pmod(xxhash64("node", "region"), size(candidates)).cast("int")
    in_window = other.distance <= assigned.distance + slack + 2 * settings.radius
    is_needed = in_window & ~((other.cell < 0) & other.linked)
    is_assigned_cell = assigned.cell == other.cell
    side_in_pair = (
        when(is_assigned_cell, INNER).when(assigned.cell < other.cell, 1).otherwise(2)
    )
    new_side = when(side == INNER, side_in_pair).otherwise(side)
    pair_key = concat_ws(
        "/", least(assigned.cell, other.cell), greatest(assigned.cell, other.cell)
    )
    subregion_key = when(side == INNER, pair_key).otherwise(other.cell.cast("string"))
    return (
        pivot_distances.withColumn("home", get(candidates, candidate_index))
        .withColumn("other", explode(cells))
        .filter(
            when(side == col("heavier_side"), is_assigned_cell).otherwise(is_needed)
        )
        .select(
            "node",
            concat_ws("/", "region", subregion_key).alias("region"),
            new_side.alias("side"),
        )
    )
