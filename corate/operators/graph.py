"""Connected components and k-cores. Both run until convergence, with no iteration limit."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from corate.operators.coratings import join_both_sides
from corate.operators.jaccard import SIMILARITY_THRESHOLD, find_similar_profiles
from corate.operators.matrix import (
    STACK_SIDES_EXPR,
    SIDES,
    RatingMatrix,
    Side,
    opposite_side,
)
from corate.operators.pairs import PAIR, symmetrize_pairs
from corate.operators.profiles import DistinctProfiles
from corate.operators.skew import lookup_join
from corate.storage import materialize

_NODE_KEY = ["side", "id"]

# If k-core peeling has not converged after this many passes, it is probably following a chain.
_PASSES_PER_SHORTCUT = 12


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, label) for each node connected to another by the (id_a, id_b) ``edges``.

    Each label is a node id from the component. The graph is contracted until no edges remain
    (Boegeholz et al., 2020): each node maps to the lowest-ranked of itself and its neighbors. The
    first iteration ranks by id, which collapses stars around their smallest node. Later iterations
    rank by a new hash, which shrinks even long chains by a constant factor, so the number of
    iterations is logarithmic.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        rank = f"xxhash64({len(mappings)}, name)" if mappings else "name"
        candidates = symmetrize_pairs(edges).selectExpr(
            "id_a AS id", "explode(array(id_a, id_b)) AS name"
        )
        mapping = materialize(
            candidates.groupBy("id").agg(expr(f"min_by(name, {rank}) AS name"))
        )
        edges = _deduplicate_edges(
            join_both_sides(edges, mapping).select("name_a", "name_b")
        )
        mappings.append(mapping)

    labels = (mappings.pop() if mappings else edges).toDF("id", "label")
    for mapping in reversed(mappings):
        labeled = lookup_join(mapping, labels.toDF("name", "label"), ["name"], "left")
        labels = materialize(labeled.selectExpr("id", "coalesce(label, name) AS label"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("x", "y").where("x != y")
    return materialize(
        non_loop_edges.selectExpr("least(x, y)", "greatest(x, y)")
        .toDF(*PAIR)
        .distinct()
    )


def find_similarity_groups(
    matrix: RatingMatrix, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return (item_id, group_id, group_size) for the components of the item similarity graph."""
    profiles = DistinctProfiles(matrix)
    labels = label_connected_components(
        find_similar_profiles(profiles, threshold).select(*PAIR)
    )
    items = profiles.to_members(labels, "left").selectExpr(
        "member AS item_id", "coalesce(label, id) AS label"
    )
    return with_component_stats(
        items, "min(item_id) AS group_id", "count(*) AS group_size"
    )


def find_rating_components(matrix: RatingMatrix) -> DataFrame:
    """Return (side, id, component, n_users, n_items) for the bipartite user-item graph."""
    # First contract each user into their most popular item, leaving an item-only graph.
    sizes = matrix.sizes("item").withColumnRenamed("id", "item_id")
    anchors = materialize(
        matrix.attach(matrix.cells, sizes, "item")
        .groupBy("user_id")
        .agg(expr("max_by(item_id, size) AS anchor"))
    )
    edges = matrix.attach(matrix.cells, anchors, "user").select("item_id", "anchor")
    labels = label_connected_components(edges).withColumnRenamed("id", "anchor")
    nodes = anchors.selectExpr("'user' AS side", "user_id AS id", "anchor").union(
        sizes.selectExpr("'item'", "item_id", "item_id AS anchor")
    )
    nodes = matrix.attach(nodes, labels, "item", "left")
    return with_component_stats(
        nodes.selectExpr("side", "id", "coalesce(label, anchor) AS label"),
        "min(id) FILTER (WHERE side = 'item') AS component",
        "count_if(side = 'user') AS n_users",
        "count_if(side = 'item') AS n_items",
    )


def with_component_stats(nodes: DataFrame, *aggregates: str) -> DataFrame:
    """Replace ``label`` with per-component aggregates, handling skew from giant components."""
    nodes = materialize(nodes)
    components = nodes.groupBy("label").agg(*map(expr, aggregates))
    return lookup_join(nodes, components, ["label"]).drop("label")


def compute_k_core(matrix: RatingMatrix, min_degree: int = 5) -> DataFrame:
    """Return the largest set of cells in which every user and item has degree >= ``min_degree``.

    Nodes below that degree are removed iteratively. Each pass rewrites only the degree table and
    shuffles only the removed nodes' cells. The remaining cells are rematerialized at passes 2, 4,
    8 and so on, since the early passes remove the most.
    """
    nodes = (
        matrix.cells.selectExpr(STACK_SIDES_EXPR)
        .groupBy(*_NODE_KEY)
        .agg(expr("count(*) AS degree"))
    )
    for iteration in count(1):
        nodes = materialize(nodes)
        removed_nodes = nodes.where(f"degree < {min_degree}")
        if removed_nodes.isEmpty():
            return _filter_cells_by_nodes(matrix, nodes)
        if iteration > 1 and iteration.bit_count() == 1:
            matrix = RatingMatrix(_filter_cells_by_nodes(matrix, nodes))
        remaining_nodes = nodes.where(f"degree >= {min_degree}")
        if iteration % _PASSES_PER_SHORTCUT == 0:
            removed_nodes = _find_cascading_removals(matrix, nodes, min_degree)
            remaining_nodes = nodes.join(removed_nodes, _NODE_KEY, "left_anti")
        degree_deltas = [
            matrix.attach(
                matrix.cells, _ids(removed_nodes, side), side, "left_semi"
            ).selectExpr(f"'{opposite_side(side)}'", f"{opposite_side(side)}_id", "-1L")
            for side in SIDES
        ]
        # A previously removed node can only reappear with a negative total.
        grouped = reduce(DataFrame.union, degree_deltas, remaining_nodes).groupBy(
            *_NODE_KEY
        )
        nodes = grouped.agg(expr("sum(degree) AS degree")).where("degree > 0")


def _find_cascading_removals(
    matrix: RatingMatrix, nodes: DataFrame, min_degree: int
) -> DataFrame:
    """Find nodes below ``min_degree`` and the chains of nodes at ``min_degree`` attached to them.

    Peeling alone would take one pass per edge of such a chain.
    """
    subgraph = RatingMatrix(
        _filter_cells_by_nodes(matrix, nodes.where(f"degree <= {min_degree}"))
    )
    components = materialize(find_rating_components(subgraph))
    low_degree_nodes = nodes.where(f"degree < {min_degree}").select(*_NODE_KEY)
    affected_components = (
        components.join(low_degree_nodes, _NODE_KEY, "left_semi")
        .select("component")
        .distinct()
    )
    affected_nodes = lookup_join(
        components, affected_components, ["component"], "left_semi"
    ).select(*_NODE_KEY)
    return materialize(affected_nodes.union(low_degree_nodes).distinct())


def _filter_cells_by_nodes(matrix: RatingMatrix, nodes: DataFrame) -> DataFrame:
    cells = matrix.cells
    for side in SIDES:
        cells = matrix.attach(cells, _ids(nodes, side), side, "left_semi")
    return cells.select(*matrix.cells.columns)


def _ids(nodes: DataFrame, side: Side) -> DataFrame:
    return nodes.where(f"side = '{side}'").selectExpr(f"id AS {side}_id")
