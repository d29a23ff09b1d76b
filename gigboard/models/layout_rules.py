"""Wrapper induction to repair extraction after a site redesign.

A redesign changes a site's markup but not its programme, so shows extracted before it serve as labels for the
pages fetched after it. The new rules select the elements that contain those shows' titles, dates and times.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    try_divide,
    url_encode,
    when,
    xxhash64,
)

from gigboard.functions.arrays import non_empty
from gigboard.functions.text import normalize_title
from gigboard.functions.times import clock_minute
from gigboard.layouts import BUILT_IN, Layouts
from gigboard.layouts.learnt import (
    READER_FIELDS,
    assemble_shows,
    stable_element_id,
    extract_values,
)
from gigboard.markup import (
    Ancestor,
    Attribute,
    Attributes,
    Each,
    Fields,
    Lineage,
    Match,
    Tag,
    Text,
    is_html,
)
from gigboard.operators.extraction import extract_listings
from gigboard.operators.pages import page_records
from gigboard.operators.runs import SOURCE_RUN_KEY, enabled, ok_runs, join_registry
from gigboard.reports.crawl import layout_drift
from gigboard.sources.files import write_text_files
from gigboard.sources.snapshots import CRAWL_KEY, current_pages, filter_by_feeds
from gigboard.workspace import prepare_for_skew_join, stage

_ELEMENT_SELECTOR = Each(
    Match(),
    Fields(
        tag=Tag(),
        attributes=Attributes(),
        text=Text(),
        lineage=Lineage(),
        parent=Ancestor(1, Fields(tag=Tag(), classes=Attribute("class"))),
    ),
)
_FIELDS = ["title", "date", "time"]
_FIELD_KEY = [*CRAWL_KEY, "field"]
_RULE_KEY = [*_FIELD_KEY, "narrowness", "rule"]
_PAGE_KEY = [*CRAWL_KEY, "snapshot_id"]
_RULE_SET_KEY = [*CRAWL_KEY, *(f"{field}_rule" for field in _FIELDS)]


class LayoutRepair:
    """Learns extraction rules for every redesign that broke a feed, and applies them to recover its shows.

    Rules are learnt from the first crawl of a redesign and apply until the feed's next redesign or successful run.
    A rule can match all known times yet assign them to the wrong shows, so title, date and time rules are
    evaluated together, on complete shows.
    """

    def __init__(
        self, snapshots: DataFrame, sources: DataFrame, layouts: Layouts = BUILT_IN
    ):
        supported_sources = enabled(sources).filter(col("layout").isin(*layouts))
        layout_changes = layout_drift(snapshots).filter(
            "redesigned AND size(gained) > 0"
        )
        redesigns = stage(
            filter_by_feeds(layout_changes.select(*CRAWL_KEY), supported_sources),
            "redesigns",
        )
        listings = stage(
            extract_listings(snapshots, filter_by_feeds(sources, redesigns), layouts),
            "listings",
        )
        successful_runs = join_registry(ok_runs(listings), sources, "feed")
        self._broken = stage(
            _find_broken_crawls(
                filter_by_feeds(snapshots, redesigns), redesigns, successful_runs
            ),
            "broken-crawls",
        )
        self._redesigns = self._broken.filter("as_of = redesigned_at").select(
            *CRAWL_KEY
        )
        self._known = stage(
            _get_shows_before_redesign(self._redesigns, successful_runs, listings),
            "known-shows",
        )

        pages = current_pages(snapshots.join(self._broken, CRAWL_KEY, "semi")).filter(
            is_html(col("body"))
        )
        self._readings = _add_candidate_rules(
            stage(_readings(pages.select(*_PAGE_KEY, "body")), "readings")
        )
        train_extractions = self._readings.join(self._redesigns, CRAWL_KEY, "semi")
        candidates = stage(_rank_rules(train_extractions, self._known), "candidates")
        best_rule_sets = _search_rule_sets(
            stage(_group_matches_by_page(train_extractions, candidates), "found"),
            candidates,
            self._known,
        )
        rank_by_field = create_map(
            *(item for field in _FIELDS for item in (lit(field), f"{field}_rule"))
        )
        selected_ranks = best_rule_sets.select(
            *CRAWL_KEY, "n_recovered", explode(rank_by_field).alias("field", "rank")
        )
        self._chosen = candidates.join(selected_ranks, [*_FIELD_KEY, "rank"])

    def shows(self) -> DataFrame:
        """Return the shows extracted by the learnt rules, including new ones, for every crawl the rules apply to."""
        learnt_rules = self._chosen.withColumnRenamed("as_of", "redesigned_at")
        active_rules = self._broken.join(learnt_rules, ["feed", "redesigned_at"])
        return _assemble_candidate_shows(
            _group_matches_by_page(self._readings, active_rules)
        ).select(
            *_PAGE_KEY,
            col("date").cast("date"),
            clock_minute(col("time")).alias("start_minute"),
            "title",
        )

    def rules(self) -> DataFrame:
        """Return one row per redesign and field, with the learnt selector, its reader and its quality metrics.

        The columns from `tag` to `reader` form a `FieldRule`; they are null if no rules recover any show.
        `shows_recovered` is the fraction of the `n_known` shows that the feed's three rules fully recover.
        """
        recovery_rate = coalesce(try_divide("n_recovered", "n_known"), lit(0.0))
        return (
            self._redesigns.join(
                self._known.groupBy(*CRAWL_KEY).agg(count("*").alias("n_known")),
                CRAWL_KEY,
                "left",
            )
            .fillna({"n_known": 0})
            .withColumn("field", explode(lit(_FIELDS)))
            .join(self._chosen, _FIELD_KEY, "left")
            .select(
                *_FIELD_KEY,
                "rule.*",
                "precision",
                "recall",
                "n_known",
                recovery_rate.alias("shows_recovered"),
            )
        )

    def save_layouts(self, folder: str) -> None:
        """Write each feed's latest rules as `<feed>.json`, which `layouts.extra.named_layout` loads as a layout."""
        rules_json = to_json(
            map_from_entries(sort_array(collect_list(struct("field", "rule"))))
        )
        rules_by_feed = (
            self._chosen.groupBy(*CRAWL_KEY)
            .agg(rules_json.alias("text"))
            .groupBy("feed")
        )
        files = rules_by_feed.agg(max_by("text", "as_of").alias("text"))
        write_text_files(
            files.withColumn("name", concat(url_encode("feed"), lit(".json"))), folder
        )


def _find_broken_crawls(
    fetches: DataFrame, redesigns: DataFrame, successful_runs: DataFrame
) -> DataFrame:
    """Return the crawls from a redesign until the feed's next successful run, with the latest `redesigned_at`."""
    events_by_kind = {
        "fetched": fetches,
        "redesigned": redesigns,
        "ok": successful_runs,
    }
    events = reduce(
        DataFrame.union,
        (
            df.select(*CRAWL_KEY, lit(kind).alias("kind"))
            for kind, df in events_by_kind.items()
        ),
    )
    crawls = events.groupBy(*CRAWL_KEY).agg(collect_set("kind").alias("kinds"))

    def get_last_event_time(kind: str) -> Column:
        return F.max(when(array_contains("kinds", kind), col("as_of"))).over(
            Window.partitionBy("feed").orderBy("as_of")
        )

    timeline = crawls.select(
        *CRAWL_KEY,
        get_last_event_time("redesigned").alias("redesigned_at"),
        get_last_event_time("ok").alias("last_ok"),
    )
    return timeline.filter(
        "redesigned_at IS NOT NULL AND (last_ok IS NULL OR last_ok < redesigned_at)"
    ).drop("last_ok")


def _get_shows_before_redesign(
    redesigns: DataFrame, successful_runs: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the distinct upcoming shows of each source's last successful run before a redesign, as string fields."""
    last_successful_runs = (
        redesigns.withColumnRenamed("as_of", "redesigned_at")
        .join(successful_runs, "feed")
        .filter("as_of < redesigned_at")
        .groupBy("feed", "redesigned_at", "source")
        .agg(F.max("as_of").alias("as_of"))
    )
    return (
        listings.join(last_successful_runs, SOURCE_RUN_KEY)
        .filter("date >= CAST(redesigned_at AS DATE)")
        .select(
            "feed",
            "redesigned_at",
            normalize_title(col("title")),
            col("date").cast("string"),
            "start_time",
        )
        .toDF(*CRAWL_KEY, *_FIELDS)
        .distinct()
    )


def _readings(pages: DataFrame) -> DataFrame:
    """Extract candidate titles, dates and times by applying every reader to each element's text and attributes."""
    elements = page_records(pages, _ELEMENT_SELECTOR).withColumn(
        "child_no",
        row_number().over(
            Window.partitionBy("snapshot_id", get("lineage", 1)).orderBy("pos")
        )
        - 1,
    )
    attribute_entries = map_entries(
        map_filter("attributes", lambda name, _: ~name.isin("class", "id", "href"))
    )
    text_entry = struct(
        lit(None).cast("string").alias("key"), col("text").alias("value")
    )
    texts = elements.select(
        "*",
        inline(array_append(attribute_entries, text_entry)).alias(
            "attribute", "written"
        ),
    )
    raw_text = col("written")
    extractions = [
        struct(lit(field), lit(reader), extract_values(raw_text, reader))
        for reader, field in READER_FIELDS.items()
    ]
    return (
        texts.select(
            "*", inline(array(*extractions)).alias("field", "reader", "values")
        )
        .filter(non_empty(col("values")))
        .withColumn("length", length("written"))
        .drop("text", "written", "pos")
    )


def _add_candidate_rules(extractions: DataFrame) -> DataFrame:
    """Add three increasingly specific rules per extraction: the element alone, plus its parent, plus its child index."""

    def build_rule(specificity: int) -> Column:
        def include_from_level(min_level: int, column: str) -> Column:
            return when(lit(specificity >= min_level), col(column))

        return struct(
            "tag",
            col("attributes")["class"].alias("classes"),
            stable_element_id(col("attributes")).alias("element_id"),
            include_from_level(1, "parent.tag").alias("parent_tag"),
            include_from_level(1, "parent.classes").alias("parent_classes"),
            include_from_level(2, "child_no").alias("child_no"),
            "attribute",
            "reader",
        )

    with_rules = extractions.select(
        "*", posexplode(array(*map(build_rule, range(3)))).alias("narrowness", "rule")
    )
    return with_rules.filter("narrowness = 0 OR parent IS NOT NULL")


def _rank_rules(extractions: DataFrame, known_shows: DataFrame) -> DataFrame:
    """Return each field's rules that match at least one known value, with their `rank` and `bound`.

    `bound` counts the known shows whose value a rule matches, an upper bound on how many it can help recover.
    `rank` is only a tie-breaker. It weights recall above precision, because an unknown value may simply be new, and
    slightly penalizes long texts. Rules that match the same elements are deduplicated, keeping the least specific.
    """
    # A title or date may appear only once on a page, but a time is expected once per set.
    expected_count = (
        when(col("field") == "time", count("*")).otherwise(1).alias("expected")
    )
    by_value = known_shows.unpivot(CRAWL_KEY, _FIELDS, "field", "value").groupBy(
        *_FIELD_KEY, "value"
    )
    known_values = by_value.agg(expected_count, count("*").alias("n_shows"))

    normalized_value = when(
        col("field") == "title", normalize_title(col("value"))
    ).otherwise(col("value"))
    dedup_window = Window.partitionBy(*_FIELD_KEY, "matches").orderBy(
        "narrowness", "rule"
    )
    score = expr(
        "5 * precision * recall / (4 * precision + recall) - 0.02 * log(length)"
    )
    rank_window = Window.partitionBy(*_FIELD_KEY).orderBy(
        score.desc(), "narrowness", "rule"
    )
    return (
        extractions.select("*", posexplode("values").alias("value_no", "value"))
        .withColumn("value", normalized_value)
        .groupBy(*_RULE_KEY, "value")
        .agg(
            count("*").alias("n"),
            avg("length").alias("length"),
            bit_xor(xxhash64("snapshot_id", "lineage", "value_no", "value")).alias(
                "matches"
            ),
        )
        .join(known_values, [*_FIELD_KEY, "value"], "left")
        .groupBy(*_RULE_KEY)
        .agg(
            expr("sum(n) FILTER (WHERE expected IS NOT NULL) / sum(n)").alias(
                "precision"
            ),
            expr("sum(least(n, expected)) FILTER (WHERE expected IS NOT NULL)").alias(
                "n_found"
            ),
            F.sum("n_shows").alias("bound"),
            avg("length").alias("length"),
            bit_xor("matches").alias("matches"),
        )
        .filter("n_found > 0")
        .withColumn("rank", row_number().over(dedup_window))
        .filter("rank = 1")
        .join(
            known_values.groupBy(*_FIELD_KEY).agg(
                F.sum("expected").alias("n_expected")
            ),
            _FIELD_KEY,
        )
        .withColumn("recall", col("n_found") / col("n_expected"))
        .withColumn("rank", row_number().over(rank_window))
    )


def _group_matches_by_page(extractions: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the matched elements into a `found` array per page and rule."""
    matches = collect_list(struct("lineage", "values")).alias("found")
    return (
        extractions.join(rules.select(*_RULE_KEY, "rank"), _RULE_KEY)
        .groupBy(*_PAGE_KEY, "field", "rank")
        .agg(matches)
    )


def _assemble_candidate_shows(matches: DataFrame) -> DataFrame:
    """Assemble shows for every combination of a title, a date and a time rule."""
    rule_matches = struct("rank", "found")
    field_aggs = [
        collect_list(when(col("field") == field, rule_matches)).alias(field)
        for field in _FIELDS
    ]
    pages = matches.groupBy(*_PAGE_KEY).agg(*field_aggs)
    for field in _FIELDS:
        pages = pages.select(
            "*", inline(field).alias(f"{field}_rule", f"{field}s")
        ).drop(field)
    shows = assemble_shows(col("titles"), col("dates"), col("times"))
    return pages.select(*_RULE_SET_KEY, "snapshot_id", inline(shows)).withColumn(
        "time", explode("times")
    )


def _search_rule_sets(
    matches: DataFrame, candidates: DataFrame, known_shows: DataFrame
) -> DataFrame:
    """Find the best rule set for each redesign, if any, using branch and bound.

    Only rules whose `bound` reaches a threshold (`floor`) are combined. If the best set recovers that many shows, no
    pruned rule could be part of a better one. Otherwise the redesign is retried with a lower threshold, down to one.
    """
    field_bounds = candidates.groupBy(*_FIELD_KEY).agg(F.max("bound").alias("bound"))
    upper_bounds = field_bounds.groupBy(*CRAWL_KEY).agg(
        F.min("bound").alias("bound"), count("*").alias("n_fields")
    )
    with_all_fields = upper_bounds.filter(col("n_fields") == len(_FIELDS))
    thresholds = with_all_fields.select(
        *CRAWL_KEY, ceil(col("bound") / 2).alias("floor")
    )
    results = []
    is_optimal = col("n_recovered") >= col("floor")
    while not results or not thresholds.isEmpty():
        eligible_rules = candidates.join(thresholds, CRAWL_KEY).filter("bound >= floor")
        best_rule_sets = _select_best_rule_sets(
            _assemble_candidate_shows(
                matches.join(eligible_rules, [*_FIELD_KEY, "rank"], "semi")
            ),
            known_shows,
        )
        evaluated = stage(
            thresholds.join(best_rule_sets, CRAWL_KEY, "left").fillna(
                {"n_recovered": 0}
            ),
            "rule-sets",
        )
        results.append(evaluated.filter(is_optimal))
        next_threshold = greatest("n_recovered", ceil(col("floor") / 8)).alias("floor")
        thresholds = evaluated.filter(~is_optimal & (col("floor") > 1)).select(
            *CRAWL_KEY, next_threshold
        )
    return reduce(DataFrame.union, results)


def _select_best_rule_sets(
    candidate_shows: DataFrame, known_shows: DataFrame
) -> DataFrame:
    """Select each crawl's rule set with the most known shows recovered, then the fewest false positives on known dates."""
    known_dates = known_shows.groupBy(*CRAWL_KEY).agg(
        collect_set("date").alias("known_dates")
    )
    is_false_positive = col("is_known").isNull() & array_contains(
        "known_dates", col("date")
    )
    rank_window = Window.partitionBy(*CRAWL_KEY).orderBy(
        desc("n_recovered"), "n_invented", desc("n_found"), *_RULE_SET_KEY
    )
    return (
        candidate_shows.select(
            *_RULE_SET_KEY, normalize_title(col("title")).alias("title"), "date", "time"
        )
        .distinct()
        .join(
            known_shows.withColumn("is_known", lit(True)), known_shows.columns, "left"
        )
        .join(prepare_for_skew_join(known_dates), CRAWL_KEY)
        .groupBy(*_RULE_SET_KEY)
        .agg(
            count("is_known").alias("n_recovered"),
            count_if(is_false_positive).alias("n_invented"),
            count("*").alias("n_found"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(*_RULE_SET_KEY, "n_recovered")
    )
