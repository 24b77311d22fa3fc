"""Rhythm similarity search: nearest neighbours, pairs within a radius and connected components.

All three take *points*: one row per ``doc_id`` with the array column ``features``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from footfall.functions.vectors import round_distance, euclidean
from footfall.operators.blocks import DISTANCE_TOLERANCE
from footfall.operators.components import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import with_running_sums, top_per_group
from footfall.operators.proximity import (
    CANDIDATE_SCHEMA,
    nearest_candidates,
    pairs_within,
)
from footfall.scratch import materialize, materialize_with_metrics
from footfall.sources.formats import empty_dataframe

# Number of vectors per grid box that are compared with other boxes in the first pass.
REPRESENTATIVES_PER_BOX = 3

# Grid box width for detecting clusters of near-duplicate vectors, and the number of leaders (lowest ids) per neighbour.
DENSE_BOX_WIDTH = 1e-7
LEADERS_PER_NEIGHBOUR = 24


def find_nearest_neighbours(
    points: DataFrame,
    k: int = 5,
    thoroughness: float = 1.0,
    cell_points: int | None = None,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours: ``doc_id, neighbour_rank, neighbour_id`` and Euclidean ``distance``.

    With ``thoroughness`` of 1 the result is exact, and distances equal to nine decimals are ranked by id.
    Among documents with the same vector, only the first ``k + 1`` can be neighbours and all share one search,
    so duplicates add no search cost. Near-duplicate vectors are resolved against the lowest ids in their
    cluster and skip the main search.
    """
    points = materialize(points.select("doc_id", "features"))
    eligible = top_per_group(points, ["features"], ["doc_id"], k + 1)
    eligible = materialize(
        eligible.select("doc_id", "features", (col("rank") == 1).alias("asks"))
    )

    search_points, resolved_candidates = _resolve_near_duplicates(eligible, k + 1)
    candidates = nearest_candidates(
        search_points, k + 1, thoroughness, cell_points
    ).unionByName(resolved_candidates)
    sort_distance = round_distance("distance") if thoroughness >= 1 else col("distance")
    top_candidates = top_per_group(
        candidates, ["doc_id"], [sort_distance, "neighbour_id"], k + 1
    )
    neighbour_lists = top_candidates.groupBy("doc_id").agg(
        sort_array(collect_list(struct("rank", "neighbour_id", "distance"))).alias(
            "found"
        )
    )
    neighbours_by_vector = eligible.join(neighbour_lists, "doc_id").select(
        "features", "found"
    )

    without_self = F.filter(
        "found", lambda neighbour: neighbour["neighbour_id"] != col("doc_id")
    )
    return (
        lookup_join(points, neighbours_by_vector, ["features"], "inner")
        .select(
            "doc_id",
            posexplode(F.slice(without_self, 1, k)).alias("index", "neighbour"),
        )
        .select(
            "doc_id",
            (col("index") + 1).alias("neighbour_rank"),
            "neighbour.neighbour_id",
            "neighbour.distance",
        )
    )


def find_close_pairs(
    points: DataFrame, radius: float, cell_points: int | None = None
) -> DataFrame:
    """Find all pairs of titled points within a Manhattan radius: ``id_a < id_b, distance, same_title``."""
    pairs = pairs_within(
        materialize(points.select("doc_id", "title", "features")), radius, cell_points
    )
    return pairs.select(
        col("a.doc_id").alias("id_a"),
        col("b.doc_id").alias("id_b"),
        "distance",
        (col("a.title") == col("b.title")).alias("same_title"),
    )


def find_connected_components(
    points: DataFrame, radius: float, cell_points: int | None = None
) -> DataFrame:
    """Cluster points connected within a Manhattan radius: ``doc_id, family_id`` (the lowest id) and ``family_size``.

    Listing all edges would be quadratic in dense regions, so points are first bucketed into grid boxes small
    enough that any two points in a box are connected. Only a few representatives per box are searched for
    edges to other boxes. If any box has more vectors than representatives, a second pass over all vectors
    finds the remaining edges, comparing only vectors that are still in different components.
    """
    if radius < 1e-6:
        raise ValueError("the radius must be at least 1e-6")
    box_width = 0.999 * radius / size("features")
    bucketed = points.select(
        "doc_id",
        "features",
        transform("features", lambda x: floor(x / box_width)).alias("box"),
    )
    box_nodes = bucketed.groupBy("box").agg(F.min("doc_id").alias("node"))
    members = materialize(
        lookup_join(bucketed, box_nodes, ["box"], "inner").drop("box")
    )

    vectors = members.select(col("node").alias("doc_id"), "features").distinct()
    is_representative = col("rank") <= REPRESENTATIVES_PER_BOX
    ranked = top_per_group(
        vectors, ["doc_id"], ["features"], REPRESENTATIVES_PER_BOX + 1
    )
    ranked, n_dense_boxes = materialize_with_metrics(
        ranked, count_if(~is_representative)
    )
    members = _merge_linked_nodes(
        members,
        pairs_within(
            ranked.filter(is_representative).drop("rank"), radius, cell_points
        ),
    )

    if n_dense_boxes:
        members = _renumber_by_size(members)
        vectors = materialize(
            members.select(col("node").alias("doc_id"), "features").distinct()
        )
        members = _merge_linked_nodes(
            members, pairs_within(vectors, radius, cell_points, shared_ids=True)
        )

    summary = members.groupBy("node").agg(
        F.min("doc_id").alias("family_id"), count("*").alias("family_size")
    )
    return lookup_join(members, summary, ["node"], "inner").select(
        "doc_id", "family_id", "family_size"
    )


def _resolve_near_duplicates(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Resolve neighbour queries inside dense clusters of near-duplicate vectors.

    Returns the points with ``asks`` cleared for resolved queries, and the results of those queries as
    ``doc_id, neighbour_id, distance``.

    Distances that round to zero are ranked by id alone, so a distance bound cannot prune them. Each dense grid box
    has *leaders*, the lowest ids in or next to it. For a point with ``k`` leaders at such a distance, they are exact.
    """
    n_leaders = LEADERS_PER_NEIGHBOUR * k

    def box_key(offset: float) -> Column:
        return transform(
            "features", lambda x: floor((x + offset) / DENSE_BOX_WIDTH + 0.5)
        )

    bucketed = points.withColumn("box", box_key(0))
    dense_boxes = (
        bucketed.groupBy("box").count().filter(col("count") > n_leaders).select("box")
    )
    dense_boxes, n_dense_boxes = materialize_with_metrics(dense_boxes, count("*"))
    if not n_dense_boxes:
        return points, empty_dataframe(points.sparkSession, CANDIDATE_SCHEMA)

    def extend_keys(prefixes: Column, indices: Column) -> Column:
        return flatten(
            transform(
                prefixes,
                lambda prefix: transform(
                    indices, lambda index: array_append(prefix, index)
                ),
            )
        )

    index_ranges = zip_with(
        box_key(-DISTANCE_TOLERANCE),
        box_key(DISTANCE_TOLERANCE),
        lambda low, high: sequence(low, high),
    )
    initial_prefixes = array(array()).cast("ARRAY<ARRAY<BIGINT>>")
    replicated = points.withColumn(
        "box", explode(aggregate(index_ranges, initial_prefixes, extend_keys))
    )
    lowest_ids = top_per_group(
        lookup_join(replicated, dense_boxes, ["box"], "inner"),
        ["box"],
        ["doc_id"],
        n_leaders,
    )
    leaders = lowest_ids.groupBy("box").agg(
        sort_array(collect_list(struct("doc_id", "features"))).alias("leaders")
    )

    dimensions = range(len(points.first()["features"]))

    def to_candidate(leader: Column) -> Column:
        distance = euclidean(
            *[
                [vector[i] for i in dimensions]
                for vector in (col("features"), leader["features"])
            ]
        )
        return struct(
            leader["doc_id"].alias("neighbour_id"), distance.alias("distance")
        )

    near_duplicates = F.filter(
        transform("leaders", to_candidate),
        lambda neighbour: round_distance(neighbour["distance"]) == 0,
    )
    queries = lookup_join(bucketed.filter("asks"), leaders, ["box"], "inner")
    resolved = materialize(
        queries.select("doc_id", F.slice(near_duplicates, 1, k).alias("found"))
    ).filter(size("found") == k)
    search_points = points.join(resolved, "doc_id", "left").withColumn(
        "asks", col("asks") & isnull("found")
    )
    return materialize(search_points.drop("found")), resolved.select(
        "doc_id", inline("found")
    )


def _merge_linked_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``node`` to all members of a connected component."""
    components = connected_components(
        edges.select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))
    )
    return lookup_join(members, components, ["node"]).select(
        "doc_id", "features", coalesce("component", "node").alias("node")
    )


def _renumber_by_size(members: DataFrame) -> DataFrame:
    """Renumber nodes by ascending size. Pairs are searched from the lower id, so the largest node runs no queries."""
    sizes = members.groupBy("node").count()
    id_mapping = with_running_sums(
        sizes, [], ["count", "node"], {"number": lit(1)}
    ).select("node", "number")
    renumbered = lookup_join(members, id_mapping, ["node"], "inner")
    return materialize(
        renumbered.select("doc_id", "features", col("number").alias("node"))
    )
