"""Exact-duplicate grouping and connected components over the links between groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import ScratchSpace, skew_join_aggregate


def group_exact_duplicates(items: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per ``id`` with the ``representative`` and ``copies`` count of its ``digest``.

    Only representatives need to be compared, so a duplicate group costs the same as one item.
    Rows with a null id are dropped, and rows that share an id are deduplicated by keeping the
    smallest digest. An item with a null digest is never treated as a duplicate.
    """
    other_cols = [name for name in items.columns if name not in ("id", "digest")]
    deduplicated = (
        items.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("digest", *other_cols)).alias("item"))
        .select("id", "item.*")
    )
    deduplicated = scratch.table(deduplicated, "items")
    groups = deduplicated.groupBy("digest").agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    )
    members = skew_join_aggregate(deduplicated, groups, "digest", "left").withColumns(
        {
            "representative": F.coalesce("representative", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    return scratch.table(members, "members")


def with_components(
    members: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to the result of ``group_exact_duplicates``.

    ``links`` must be materialized. Each row connects a representative ``id`` to a ``root``, and
    its ``links`` column holds a partial count of the items directly linked to that ``id``.
    """
    components = connected_components(links.select("id", "root"), scratch)
    link_stats = (
        links.select("id", "links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy(F.col("id").alias("representative"))
        .agg(F.sum("links").alias("links"), F.min("component_id").alias("component_id"))
    )
    return skew_join_aggregate(
        members, link_stats, "representative", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "representative"),
            "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
        }
    )


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``id`` in ``pairs`` to the smallest id in its component, omitting self-mappings.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). No step increases the edge count or
    collects a node's neighbors, and the number of rounds is logarithmic in the component size.
    """
    edge_cols = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "parent"
    )
    edges = scratch.table(
        pairs.select(*edge_cols).where("node != parent").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)), "edges")
    return edges.toDF("id", "component_id")


def _get_min_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent")).toDF(key_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = skew_join_aggregate(
        edges, _get_min_parents(edges, "parent"), "parent", "left"
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = skew_join_aggregate(edges, _get_min_parents(edges, "node"), "node")
    relinked = joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, is_parent)"
    )
    counts = endpoints.groupBy("id").agg(
        (F.sum("parents") + F.max("is_parent")).alias("ties")
    )
    return counts.where("ties > 1").count() == 0
