"""Entity resolution that groups a song's name variants across renames and reissues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from listenlab.operators.joins import skew_join, with_group_totals
from listenlab.operators.plays import count_plays, filter_keyed_plays
from listenlab.sources.filesystem import materialize, replace_checkpoint


def resolve_song_groups(plays: DataFrame) -> DataFrame:
    """Assign each ``track_artist`` to the group of names transitively linked by shared ids."""
    name_id_pairs = materialize(
        count_plays(filter_keyed_plays(plays), ["track_artist", "track_uri"])
    )
    # Link each name to the smallest name for its id, which connects them without all-pairs edges.
    names_by_id = name_id_pairs.filter(col("track_uri") != "").groupBy("track_uri")
    name_id_pairs = skew_join(
        name_id_pairs,
        names_by_id.agg(F.min("track_artist").alias("anchor")),
        ["track_uri"],
    )
    edges = name_id_pairs.select(
        col("track_artist").alias("high"), col("anchor").alias("low")
    )
    roots = connected_components(edges.filter("high > low")).toDF(
        "track_artist", "root"
    )

    name_counts = name_id_pairs.groupBy("track_artist").agg(
        F.sum("track_listen_count").alias("track_listen_count"),
        count_if(col("anchor") == col("track_artist")).alias("anchored_ids"),
    )
    grouped = name_counts.join(roots, "track_artist", "left")
    grouped = materialize(
        grouped.withColumn("group_key", coalesce("root", "track_artist"))
    )
    aggregations = [
        count("*").alias("group_names"),
        F.sum("anchored_ids").alias("group_ids"),
        F.sum("track_listen_count").alias("group_listen_count"),
    ]
    return with_group_totals(grouped, aggregations, ["group_key"]).select(
        "track_artist", "track_listen_count", "group_key", "totals.*"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each points to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path converges in a number of
    iterations that is logarithmic in its length.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = replace_checkpoint(edges, _small_star(_large_star(edges)))
    return edges


def _find_parents(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the smallest neighbour of each node that has a neighbour smaller than itself."""
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the ``low`` endpoint of each edge with that node's parent, if it has one."""
    with_parent = skew_join(edges, _find_parents(edges, "low"), ["low"])
    return with_parent.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its parent."""
    with_parent = skew_join(edges, _find_parents(edges, "high"), ["high"])
    node = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return with_parent.select(node.alias("high"), col("parent").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("links") > 1)).isEmpty()
