"""Location analysis of trip logs: misspelled names, towns missing from the gazetteer, and distances between towns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.domain import UNKNOWN
from haulbook.operators.components import group_by_shared_links
from haulbook.operators.joins import join_lookup
from haulbook.operators.median import exact_medians
from haulbook.operators.shortest_paths import shortest_paths
from haulbook.operators.spelling import match_within_edits, one_edit_patterns
from haulbook.storage import materialize

_TRIP_ENDPOINTS = ("origin", "destination")


def _unknown_spellings(trips: DataFrame, normalized_city: Column) -> DataFrame:
    """Count the ``mentions`` of each ``spelling`` among trip endpoints that could not be geocoded."""
    cities = F.array(
        *(
            F.when(F.col(f"{end}_jurisdiction") == UNKNOWN, F.col(f"{end}_city"))
            for end in _TRIP_ENDPOINTS
        )
    )
    spellings = (
        trips.filter(
            (F.col("origin_jurisdiction") == UNKNOWN)
            | (F.col("destination_jurisdiction") == UNKNOWN)
        )
        .select(F.explode(cities).alias("city"))
        .select(normalized_city.alias("spelling"))
        .filter(~F.col("spelling").isin("", UNKNOWN.lower()))
    )
    return materialize(
        spellings.groupBy("spelling").agg(F.count("*").alias("mentions")), "spellings"
    )


def suggest_towns(trips: DataFrame, towns: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match each unknown spelling to the closest known town within ``max_edits`` and count tied candidates."""
    spellings = _unknown_spellings(trips, F.lower("city"))
    town_names = towns.withColumn("name", F.lower("city"))
    best_matches = (
        match_within_edits(
            spellings.select("spelling"), "spelling", town_names, "name", max_edits
        )
        .groupBy("spelling", "edit_distance")
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct("match_rank", "city", "jurisdiction")).alias("town"),
        )
        .groupBy("spelling")
        .agg(F.min(F.struct("edit_distance", "candidates", "town")).alias("best"))
    )
    return spellings.join(best_matches, "spelling", "left").select(
        "spelling",
        "mentions",
        "best.town.city",
        "best.town.jurisdiction",
        "best.edit_distance",
        F.zeroifnull("best.candidates").alias("candidates"),
    )


def cluster_unknown_places(trips: DataFrame) -> DataFrame:
    """Cluster unknown spellings connected by single edits, naming each cluster after its most frequent spelling."""
    spellings = _unknown_spellings(
        trips, F.lower(F.trim(F.substring_index("city", ",", 1)))
    )
    # Use hashes as node IDs to avoid repeating a long spelling for each of its edit patterns.
    spelling = F.col("spelling")
    nodes = spellings.withColumn("node", F.md5("spelling"))
    groups = group_by_shared_links(
        one_edit_patterns(nodes, "node", "spelling").withColumnRenamed(
            "pattern", "link"
        )
    )
    cluster_id = F.coalesce("component", "node").alias("cluster")
    clustered = nodes.join(groups, "node", "left").select(
        spelling, "mentions", cluster_id
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min_by(spelling, F.struct(-F.col("mentions"), spelling)).alias(
            "cluster_name"
        ),
        F.count("*").alias("cluster_spellings"),
        F.sum("mentions").alias("cluster_mentions"),
    )
    return join_lookup(clustered, cluster_stats, ["cluster"]).drop("cluster")


def town_distances(trips: DataFrame, towns: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path km between all connected towns, each identified by its lowest ``match_rank``.

    Two towns share an edge if at least ``min_trips`` trips connect them. Its weight is the median trip distance.
    """
    town_ids = towns.groupBy("city", "jurisdiction").agg(F.min("match_rank"))
    valid_trips = trips.filter(F.col("distance_km") > 0)
    for end in _TRIP_ENDPOINTS:
        join_keys = [f"{end}_city", f"{end}_jurisdiction"]
        valid_trips = join_lookup(
            valid_trips, town_ids.toDF(*join_keys, end), join_keys, "inner"
        )
    valid_trips = valid_trips.filter(F.col("origin") != F.col("destination"))
    undirected_trips = valid_trips.withColumns(
        {"a": F.least(*_TRIP_ENDPOINTS), "b": F.greatest(*_TRIP_ENDPOINTS)}
    )
    medians = exact_medians(undirected_trips, ["a", "b"], "distance_km")
    edges = medians.filter(F.col("samples") >= min_trips).select(
        "a", "b", F.col("median").alias("length")
    )
    edges = materialize(edges, "roads")
    distances = shortest_paths(edges).toDF("from_town", "to_town", "shortest_km")
    return distances.join(
        edges.toDF("from_town", "to_town", "direct_km"),
        ["from_town", "to_town"],
        "left",
    )
