"""Per-night reports: tonight's shows, options for the next set, and club-to-club itineraries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from gigboard.functions.arrays import last_element
from gigboard.functions.text import strip_text
from gigboard.functions.times import minutes_since_night_start
from gigboard.operators.grid import CITY_RUN_KEY, MAX_ROWS, upcoming_filter
from gigboard.operators.ranking import add_row_number
from gigboard.operators.runs import (
    SOURCE_RUN_KEY,
    current_calendars,
    filter_to_ok_runs,
    ok_runs,
    join_registry,
)
from gigboard.workspace import prepare_for_skew_join, materialize, task_count

_NIGHT_KEY = ["city", "date"]


def night_order_slots(
    listings: DataFrame, sources: DataFrame, limit: int = MAX_ROWS
) -> DataFrame:
    """Return each schedule's first `limit` slots by date and time of night, with per-day row spans for display.

    Listings are the streamed side of the hash join with runs, so they are not buffered until after a repartition
    whose partition count scales with the table.
    """
    n_partitions = task_count(listings)
    slot_key = [*CITY_RUN_KEY, "date", "start_minute"]
    runs = prepare_for_skew_join(
        join_registry(ok_runs(listings), sources, "city")
    ).hint("shuffle_hash")
    sets = (
        upcoming_filter(listings).join(runs, SOURCE_RUN_KEY).select(*slot_key, "source")
    )
    schedule_window = Window.partitionBy(*CITY_RUN_KEY).orderBy(
        "date", minutes_since_night_start(col("start_minute")), "start_minute"
    )
    day_window = Window.partitionBy(*CITY_RUN_KEY, "date")
    return (
        sets.repartition(n_partitions, *slot_key)
        .distinct()
        .groupBy(*slot_key)
        .agg(count("*").cast("int").alias("n_venues"))
        .repartition(n_partitions, *CITY_RUN_KEY)
        .select(
            *CITY_RUN_KEY,
            row_number().over(schedule_window).alias("slot_no"),
            "date",
            "start_minute",
            "n_venues",
        )
        .filter(col("slot_no") <= limit)
        .withColumn(
            "row_in_day", col("slot_no") - F.min("slot_no").over(day_window) + 1
        )
        .withColumn("rowspan", count("*").over(day_window).cast("int"))
    )


def who_plays_tonight(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """For each run and city, return one numbered row per club and title on the run date, with all its set times."""
    tonight = filter_to_ok_runs(listings).filter(
        col("date") == col("as_of").cast("date")
    )
    set_times = sort_array(
        collect_set(
            struct(
                minutes_since_night_start(col("start_minute")).alias("time"),
                "start_minute",
            )
        )
    )
    lines = tonight.groupBy(
        *SOURCE_RUN_KEY, strip_text(col("title")).alias("title")
    ).agg(set_times.alias("sets"))
    lines = join_registry(lines, sources, "city", "venue", "ordinal").withColumn(
        "opens", col("sets")[0]["time"]
    )
    return add_row_number(
        lines, "line_no", CITY_RUN_KEY, ["opens", "ordinal", "source", "title"]
    ).select(
        *CITY_RUN_KEY,
        "line_no",
        "source",
        "venue",
        "title",
        col("sets.start_minute").alias("set_minutes"),
    )


def next_set_options(
    listings: DataFrame, sources: DataFrame, min_gap: int = 60, max_gap: int = 180
) -> DataFrame:
    """For each current set, summarize the shows at the city's other clubs `min_gap` to `max_gap` minutes later.

    To avoid a self-join of sets, city-wide totals are precomputed in a per-night timeline with at most one row per
    minute. Each set joins to that timeline and subtracts its own club's contribution.
    """
    club_night_window = Window.partitionBy("source", "date").orderBy("time")
    sets = materialize(
        _current_sets(listings, sources).withColumns(
            {
                "previous_time": lag("time").over(club_night_window),
                "own_options": coalesce(
                    F.sum("n_shows").over(
                        club_night_window.rangeBetween(min_gap, max_gap)
                    ),
                    lit(0),
                ),
            }
        )
    )
    next_set = when(col("best.source") != col("source"), col("best")).otherwise(
        col("runner_up")
    )
    return sets.join(
        _build_night_timeline(sets, min_gap, max_gap), [*_NIGHT_KEY, "time"]
    ).select(
        "source",
        "date",
        "start_minute",
        (col("city_options") - col("own_options")).alias("n_options"),
        (col("city_clubs") - (col("own_options") > 0).cast("int"))
        .cast("int")
        .alias("n_clubs"),
        next_set["source"].alias("next_source"),
        next_set["start_minute"].alias("next_minute"),
        next_set["title"].alias("next_title"),
    )


def night_itinerary(
    listings: DataFrame, sources: DataFrame, min_gap: int = 90
) -> DataFrame:
    """Build a greedy itinerary per city and night, starting at the first set.

    Each following stop is the earliest set at a different club that starts at least `min_gap` minutes later.
    """

    def append_if_reachable(stops: Column, candidate: Column) -> Column:
        last_stop = last_element(stops)
        is_reachable = (candidate["time"] >= last_stop["time"] + min_gap) & (
            candidate["source"] != last_stop["source"]
        )
        return when(
            last_stop.isNull() | is_reachable, array_append(stops, candidate)
        ).otherwise(stops)

    nights = (
        _rank_clubs(_current_sets(listings, sources))
        .filter(_is_candidate())
        .groupBy(*_NIGHT_KEY)
        .agg(sort_array(collect_list(_option_struct())).alias("candidates"))
    )
    stops = aggregate("candidates", F.slice("candidates", 1, 0), append_if_reachable)
    return nights.select(
        *_NIGHT_KEY, posexplode(stops).alias("stop_at", "stop")
    ).select(
        *_NIGHT_KEY,
        (col("stop_at") + 1).alias("stop_no"),
        "stop.source",
        "stop.start_minute",
        "stop.title",
    )


def _current_sets(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per source, date and start time, with its night-relative `time`, show count and minimum title."""
    return (
        current_calendars(listings, sources)
        .groupBy(*_NIGHT_KEY, "source", "start_minute")
        .agg(count_distinct("title").alias("n_shows"), F.min("title").alias("title"))
        .withColumn("time", minutes_since_night_start(col("start_minute")))
    )


def _rank_clubs(sets: DataFrame) -> DataFrame:
    return sets.withColumn(
        "club_rank",
        dense_rank().over(Window.partitionBy(*_NIGHT_KEY, "time").orderBy("source")),
    )


def _is_candidate() -> Column:
    """Match the first two clubs per minute. Only the current club is ever excluded, so no other can be chosen."""
    return col("club_rank") <= 2


def _option_struct() -> Column:
    return struct("time", "source", "title", "start_minute")


def _build_night_timeline(sets: DataFrame, min_gap: int, max_gap: int) -> DataFrame:
    """Per night and minute, count reachable shows and clubs, and pick the `best` set and another club's `runner_up`.

    Distinct clubs are counted with a sweep line. Each set makes its club reachable over an interval of minutes,
    clipped so that a club's intervals don't overlap. A running sum of +1 at each interval start and -1 at each end
    then gives the distinct count.
    """

    def make_event(
        time: Column,
        n_shows: Column | int = 0,
        n_clubs: int = 0,
        option: Column | None = None,
    ) -> Column:
        fields = {
            "time": time,
            "n_shows": n_shows,
            "n_clubs": n_clubs,
            "option": option,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    time = col("time")
    events = array(
        make_event(
            time, n_shows=col("n_shows"), option=when(_is_candidate(), _option_struct())
        ),
        make_event(
            greatest(time - max_gap, col("previous_time") - min_gap + 1), n_clubs=1
        ),
        make_event(time - min_gap + 1, n_clubs=-1),
    )
    running_window = Window.partitionBy(*_NIGHT_KEY).orderBy("time")
    lookahead_window = running_window.rangeBetween(min_gap, max_gap)
    other_club_options = F.filter(
        "options", lambda option: option["source"] != col("best.source")
    )
    return (
        _rank_clubs(sets)
        .select(*_NIGHT_KEY, inline(events))
        .groupBy(*_NIGHT_KEY, "time")
        .agg(
            F.sum("n_shows").alias("n_shows"),
            F.sum("n_clubs").alias("n_clubs"),
            collect_list("option").alias("options"),
        )
        .select(
            *_NIGHT_KEY,
            "time",
            coalesce(F.sum("n_shows").over(lookahead_window), lit(0)).alias(
                "city_options"
            ),
            F.sum("n_clubs").over(running_window).alias("city_clubs"),
            flatten(collect_list("options").over(lookahead_window)).alias("options"),
        )
        .withColumn("best", array_min("options"))
        .withColumn("runner_up", array_min(other_club_options))
        .drop("options")
    )
