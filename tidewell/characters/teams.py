"""Team analytics that split the comma-separated `teams` and `creators` into individual names.

The graphs use teams as nodes, and only characters in multiple teams create edges. Members of a
large team therefore need one lookup each instead of a pairwise self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tidewell.functions.text import is_finite, split_names
from tidewell.operators.frames import union_all
from tidewell.operators.graphs import connected_components, shortest_distances
from tidewell.operators.lookups import lookup_join
from tidewell.operators.versions import top_n_per_key
from tidewell.storage.scratch import materialize


def summarize_teams(characters: DataFrame) -> DataFrame:
    """Compute each team's size, distinct universe count, mean weight and most frequent creator."""
    members = (
        characters.filter(isnotnull("teams"))
        .select("id", "teams", "universe", "weight", "creators")
        .distinct()
        .withColumn("team", explode(split_names("teams")))
    )
    team_stats = members.groupBy("team").agg(
        count("*").alias("members"),
        count_distinct("universe").alias("universes"),
        avg(when(is_finite("weight"), col("weight"))).alias("avg_weight"),
    )
    creator_counts = (
        members.select("team", explode(split_names("creators")).alias("top_creator"))
        .groupBy("team", "top_creator")
        .count()
    )
    top_creators = top_n_per_key(
        creator_counts, ["team"], [desc("count"), "top_creator"], 1
    )
    return team_stats.join(top_creators, "team", "left").select(
        *team_stats.columns,
        "top_creator",
        zeroifnull("count").alias("top_creator_members")
    )


def find_team_networks(characters: DataFrame) -> DataFrame:
    """Assign each character to a network, a connected component formed by shared teams.

    The network id is its lowest character id. A character with no team forms a singleton network.
    """
    character_teams = _get_character_teams(characters).withColumn(
        "node", get("teams", 0)
    )
    members = character_teams.filter(isnotnull("node"))
    edges = members.select("node", explode("teams")).toDF("a", "b").distinct()
    team_components = connected_components(edges)
    member_components = materialize(
        lookup_join(members, team_components, ["node"]).select("id", "component")
    )
    network_stats = materialize(
        union_all([member_components, team_components])
        .groupBy("component")
        .agg(
            F.min("id").alias("network_id"),
            count("id").alias("network_size"),
            count("node").alias("network_teams"),
        )
    )
    singletons = character_teams.filter(isnull("node")).select(
        "id",
        col("id").alias("network_id"),
        lit(1).alias("network_size"),
        lit(0).alias("network_teams"),
    )
    return (
        lookup_join(member_components, network_stats, ["component"])
        .drop("component")
        .unionByName(singletons)
    )


def compute_degrees_of_separation(characters: DataFrame) -> DataFrame:
    """Compute each character's shortest-path distance to the largest team via shared teams.

    `via_id` is the lowest id among teammates who are one hop closer. Both `distance` and `via_id`
    are null for unreachable characters.
    """
    character_teams = _get_character_teams(characters)
    memberships = character_teams.select("id", explode("teams").alias("node"))
    largest_team = (
        memberships.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    )
    links = materialize(
        character_teams.filter(size("teams") > 1)
        .groupBy("teams")
        .agg(F.min("id").alias("link"))
        .select("link", explode("teams").alias("node"))
    )
    reachable = materialize(
        lookup_join(memberships, shortest_distances(links, largest_team), ["node"])
    )
    # A team's distance is the maximum over its members; members below it are one hop closer.
    predecessors = materialize(
        reachable.withColumn(
            "own_distance", F.min("distance").over(Window.partitionBy("id"))
        )
        .filter(col("own_distance") < col("distance"))
        .groupBy("node")
        .agg(F.min("id").alias("via_id"))
    )
    return (
        union_all(
            [
                lookup_join(reachable, predecessors, ["node"], "left"),
                character_teams.select("id"),
            ]
        )
        .groupBy("id")
        .agg(
            F.min(when(isnotnull("node"), struct("distance", "via_id"))).alias("route")
        )
        .select("id", "route.*")
    )


def _get_character_teams(characters: DataFrame) -> DataFrame:
    """Return one row per character, with `teams` as a sorted array or null."""
    deduplicated = characters.select("id", "teams").distinct()
    return materialize(
        deduplicated.withColumn("teams", sort_array(split_names("teams")))
    )
