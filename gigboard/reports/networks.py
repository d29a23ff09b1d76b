"""Connected-component reports: spelling variants of an act, and performers who share line-ups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from gigboard.functions.arrays import once
from gigboard.functions.text import performers
from gigboard.operators.components import EDGES_PER_TASK, connected_components
from gigboard.operators.runs import (
    distinct_sets,
    filter_valid_listings,
    normalize_titles_to_acts,
    join_registry,
)
from gigboard.operators.spelling import one_edit_links
from gigboard.workspace import prepare_for_skew_join, stage


def title_variant_groups(
    listings: DataFrame,
    sources: DataFrame,
    min_length: int = 8,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each city's acts to the `canonical` spelling of their group, which is the one with the most sets.

    A group is a connected component of acts that have at least `min_length` characters, linked by single edits.
    """
    sets = join_registry(distinct_sets(listings), sources, "city")
    act_counts = sets.groupBy("city", "act").agg(count("*").alias("n_sets"))
    acts = stage(act_counts.withColumn("id", monotonically_increasing_id()), "acts")
    eligible_acts = acts.filter(length("act") >= min_length).withColumnRenamed(
        "act", "text"
    )
    groups = connected_components(
        one_edit_links(eligible_acts, within=["city"]), edges_per_task
    ).toDF("id", "group")

    most_frequent_spelling = F.min(struct(-col("n_sets"), "act"))["act"]
    group_stats = (
        acts.join(groups, "id")
        .groupBy("group")
        .agg(most_frequent_spelling.alias("usual"), count("*").alias("size"))
    )
    return acts.join(
        groups.join(prepare_for_skew_join(group_stats), "group"), "id", "left"
    ).select(
        "city",
        "act",
        "n_sets",
        coalesce("usual", "act").alias("canonical"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def performer_circles(
    listings: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each performer's partner count and `circle`, their connected component in the shared line-up graph."""
    acts = normalize_titles_to_acts(
        filter_valid_listings(listings).select("title").distinct()
    )
    lineups = acts.select(
        once(sort_array(performers(col("act")))).alias("names")
    ).distinct()
    members = stage(
        lineups.select(
            unhex(sha2(to_json("names"), 256)).alias("bill"),
            array_size("names").alias("size"),
            get("names", 0).alias("first_name"),
            "names",
        )
        .withColumn("performer", explode("names"))
        .drop("names"),
        "bills",
    )
    # Linking each performer to the first in the line-up yields the same components as linking every pair.
    edges = members.select(col("performer").alias("a"), col("first_name").alias("b"))
    labels = connected_components(edges, edges_per_task).toDF("performer", "component")
    component_stats = labels.groupBy("component").agg(
        F.min("performer").alias("circle"), count("*").alias("circle_size")
    )
    return (
        _partner_counts(members)
        .join(
            labels.join(prepare_for_skew_join(component_stats), "component"),
            "performer",
        )
        .select("performer", "n_partners", "circle", "circle_size")
    )


def _partner_counts(members: DataFrame) -> DataFrame:
    """Count each performer's distinct partners, using the size of their largest line-up as the base count.

    Only their other line-ups are joined to find additional partners, which avoids expanding a big band into all pairs.
    """
    largest_lineups = members.groupBy("performer").agg(
        F.max(struct("size", "bill")).alias("largest")
    )
    lineup_partners = members.select("bill", col("performer").alias("partner"))
    extra_partner_counts = (
        members.join(prepare_for_skew_join(largest_lineups), "performer")
        .filter("size > 1 AND bill != largest.bill")
        .join(lineup_partners, "bill")
        .select("performer", "partner", "largest.bill")
        .distinct()
        .join(lineup_partners, ["bill", "partner"], "left_anti")
        .groupBy("performer")
        .count()
    )
    n_partners = col("largest.size") - 1 + coalesce("count", lit(0))
    return largest_lineups.join(extra_partner_counts, "performer", "left").select(
        "performer", n_partners.alias("n_partners")
    )
