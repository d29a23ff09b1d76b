"""Entity resolution from free-form listing titles to acts.

An act is identified by its leader: `Ann Lee Trio`, `Ann Lee, Bo Park & Cy Oh`, `"Night Songs" feat. Ann Lee`,
`Ann Lea Quartet` and `Lee 4piece` all resolve to one act. `billing` extracts the names from each title, and
each name is then fuzzy-matched to a canonical spelling, chosen by frequency.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    substring_index,
    translate,
    when,
    xxhash64,
)

from gigboard.functions.text import normalize_title, is_act
from gigboard.models.billing import extract_billed_names
from gigboard.operators.components import connected_components
from gigboard.operators.runs import SHOW_KEY, filter_valid_listings
from gigboard.workspace import prepare_for_skew_join, stage, disable_broadcast_joins

_ACCENTED = [
    c
    for c in map(chr, range(0xC0, 0x250))
    if c.islower() and len(unicodedata.normalize("NFD", c)) > 1
]
_UNACCENTED = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]

# A match from another city is accepted only if it is one edit away and at least this many times as frequent.
_TOURING_FACTOR = 10


def resolve_acts(
    listings: DataFrame,
    sources: DataFrame,
    min_typo_length: int = 8,
    max_name_length: int | None = 40,
) -> DataFrame:
    """Return one row per city and title, with its `act`, a cross-city `act_id`, and the `others` billed.

    `method` records how the act was matched: `as written`, `typo`, `surname`, or `placeholder` for a title
    that names no act.

    Names shorter than `min_typo_length` are not fuzzy-matched, as a typo is indistinguishable from another person.
    Text longer than `max_name_length` is treated as a description: one edit counts as a typo, but two may be
    intentional. Pass None to search for two edits at any length, at a cost quadratic in that length.
    """
    shows = (
        filter_valid_listings(listings)
        .groupBy(*SHOW_KEY)
        .agg(count_distinct("as_of").alias("n_runs"))
    )
    titles = stage(
        shows.join(sources.select("source", "city"), "source")
        .groupBy("city", "title")
        .agg(count("*").alias("n_sets"), F.sum("n_runs").alias("n_sightings"))
        .withColumn("folded", normalize_title(col("title"))),
        "titles",
    )
    with disable_broadcast_joins(listings.sparkSession):
        return stage(_resolve_titles(titles, min_typo_length, max_name_length), "acts")


def _resolve_titles(
    titles: DataFrame, min_typo_length: int, max_name_length: int | None
) -> DataFrame:
    names = extract_billed_names(
        titles.select("folded").filter(is_act(col("folded"))).distinct()
    )
    names = names.withColumn("key", _strip_accents(col("name")))
    mentions = stage(titles.join(names, "folded", "left"), "billings")
    spellings = _rank_spellings(mentions.filter("name IS NOT NULL"))
    people = _resolve_surnames(
        _resolve_typos(spellings, min_typo_length, max_name_length)
    )

    def get_leader_value(column: str) -> Column:
        return F.max(when(col("is_leader"), col(column)))

    return (
        mentions.join(people, ["city", "key"], "left")
        .groupBy("city", "title", "n_sets")
        .agg(
            xxhash64(get_leader_value("person_key")).alias("act_id"),
            get_leader_value("person").alias("act"),
            sort_array(collect_set(when(~col("is_leader"), col("person")))).alias(
                "others"
            ),
            coalesce(get_leader_value("method"), lit("placeholder")).alias("method"),
        )
        .withColumn("act_id", when(col("act").isNotNull(), col("act_id")))
    )


def _strip_accents(text: Column) -> Column:
    return regexp_replace(
        translate(text, "".join(_ACCENTED), "".join(_UNACCENTED)), r"\p{M}", ""
    )


def _rank_spellings(mentions: DataFrame) -> DataFrame:
    """Return one row per city and unaccented spelling, with `standing`, a sort key of its frequency across all cities.

    `is_envoy` marks one representative row per spelling, for use in comparisons that ignore the city.
    """
    n_sightings = F.sum("n_sightings").alias("n_sightings")
    last_city = F.max("city").alias("city")
    variants = mentions.groupBy("key", "name").agg(
        count("*").alias("n_titles"), n_sightings, last_city
    )
    most_common_name = F.max(struct("n_titles", "n_sightings", "name"))["name"].alias(
        "name"
    )
    sort_key = struct(
        F.sum("n_titles").alias("n_titles"), n_sightings, "key", most_common_name
    )
    global_stats = variants.groupBy("key").agg(
        sort_key.alias("standing"), last_city.alias("last_city")
    )
    spellings = (
        mentions.select("city", "key")
        .distinct()
        .join(prepare_for_skew_join(global_stats), "key")
    )
    spellings = spellings.withColumn(
        "is_envoy", col("city").eqNullSafe(col("last_city"))
    ).drop("last_city")
    return stage(spellings.withColumn("id", monotonically_increasing_id()), "spellings")


def _resolve_typos(
    spellings: DataFrame, min_typo_length: int, max_name_length: int | None
) -> DataFrame:
    """Map each spelling to `best`, the `standing` of its canonical spelling, following typo matches transitively.

    Candidate pairs come from symmetric-delete blocking. The blocking keys (`file`) are formed by deleting up to two
    characters within a city and up to one across cities, so any two spellings that close share a block. A spelling is
    compared only with the recurring spellings and the top-ranked one in each block, which avoids pairing the many
    one-off misspellings of a name with each other. Only representative rows (`is_envoy`) are compared across cities,
    so a touring act is not matched with itself for every pair of cities.
    """

    def delete_one_char(column: str, start: Column) -> list[Column]:
        position = explode(sequence(start, length(column))).alias(f"{column}_cut")
        return [
            position,
            concat(
                left(column, col(f"{column}_cut")),
                substr(column, col(f"{column}_cut") + 2),
            ),
        ]

    allow_two_deletes = col("is_local") & (
        max_name_length is None or length("key") <= max_name_length
    )
    first_position, first_variant = delete_one_char("key", lit(0))
    second_position, second_variant = delete_one_char(
        "rest", when(allow_two_deletes, col("key_cut")).otherwise(length("rest"))
    )
    blocks = (
        spellings.filter(length("key") >= min_typo_length)
        .withColumn(
            "is_local",
            explode(when(col("is_envoy"), lit([True, False])).otherwise(lit([True]))),
        )
        .select("*", first_position)
        .withColumn("rest", first_variant)
        .select("*", second_position)
        .select(
            "id",
            "is_local",
            xxhash64(when(col("is_local"), col("city")), second_variant).alias("file"),
        )
    )
    # Nearly all blocks contain a single spelling. Dropping those first leaves few pairs to compare.
    block_window = Window.partitionBy("file")
    shared_blocks = blocks.withColumn(
        "is_shared", F.min("id").over(block_window) != F.max("id").over(block_window)
    ).filter("is_shared")
    blocks = stage(
        shared_blocks.drop("is_shared")
        .distinct()
        .join(spellings.select("id", "standing"), "id"),
        "near-spellings",
    )
    entry = struct("standing", "id")
    recurring = blocks.filter("standing.n_titles > 1").select(
        "file", entry.alias("head")
    )
    candidates = recurring.union(blocks.groupBy("file").agg(F.max(entry)))

    spelling = col("standing")
    candidate = col("head.standing")
    distance = levenshtein(spelling["key"], candidate["key"], 3)
    is_plausible_typo = when(
        col("is_local"),
        (distance == 1) | (distance.between(2, 3) & (spelling["n_titles"] == 1)),
    ).otherwise(
        (distance == 1)
        & (candidate["n_titles"] >= _TOURING_FACTOR * spelling["n_titles"])
    )
    # Spellings with similar frequencies are treated as different people.
    is_one_off = (spelling["n_titles"] == 1) & (
        (candidate["n_titles"] > 1)
        | (candidate["n_sightings"] >= 2 * spelling["n_sightings"])
    )
    match_rank = struct(
        -distance, candidate, ~col("is_local"), col("head.id").alias("id")
    )
    matches = stage(
        blocks.join(candidates, "file")
        .filter(
            (is_one_off | (candidate["n_titles"] >= 3 * spelling["n_titles"]))
            & is_plausible_typo
        )
        .groupBy("id", "is_local", spelling["key"].alias("key"))
        .agg(F.max(match_rank).alias("offer")),
        "offers",
    )
    cross_city_matches = (
        matches.filter("NOT is_local")
        .drop("id")
        .join(spellings.select("key", "id"), "key")
    )
    edges = (
        matches.filter("is_local")
        .unionByName(cross_city_matches)
        .groupBy(col("id").alias("a"))
        .agg(F.max("offer")["id"].alias("b"))
    )
    components = connected_components(edges).toDF("id", "family")
    canonical = (
        spellings.join(components, "id")
        .groupBy("family")
        .agg(F.max("standing").alias("best"))
    )
    resolved = spellings.join(
        components.join(prepare_for_skew_join(canonical), "family"), "id", "left"
    )
    return stage(
        resolved.select("city", "key", coalesce("best", "standing").alias("best")),
        "people",
    )


def _resolve_surnames(people: DataFrame) -> DataFrame:
    """Resolve each single-word name to the city's most frequent full name with that surname, if there is one."""
    people = people.withColumn("surname", substring_index("best.key", " ", -1))
    has_first_name = col("best.key").contains(" ")
    surname_lookup = (
        people.filter(has_first_name)
        .groupBy("city", "surname")
        .agg(F.max("best").alias("bearer"))
    )
    is_surname_match = ~has_first_name & col("bearer").isNotNull()
    person = when(is_surname_match, col("bearer")).otherwise(col("best"))
    method = (
        when(is_surname_match, "surname")
        .when(person["key"] != col("key"), "typo")
        .otherwise("as written")
    )
    return people.join(
        prepare_for_skew_join(surname_lookup), ["city", "surname"], "left"
    ).select(
        "city",
        "key",
        person["key"].alias("person_key"),
        person["name"].alias("person"),
        method.alias("method"),
    )
