"""Evaluate models and estimates on held-out data or against ground truth."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pandas as pd

from gigboard.layouts.extra import named_layout
from gigboard.models.act_resolution import resolve_acts
from gigboard.models.layout_rules import LayoutRepair
from gigboard.models.outcomes import predict_withdrawal_risk
from gigboard.operators.extraction import extract_listings
from gigboard.queries import models, programme, with_sql_definitions
from gigboard.schemas import SNAPSHOTS
from gigboard.sources.tables import DataFolder, read_table
from tests import sample_pages as page
from tests.helpers import (
    TODAY,
    assert_same_rows,
    fetch,
    frame,
    label,
    listing,
    night,
    rows_of,
    run_sql,
    source,
    write_tables,
)

FIRST_FETCH_SQL = (
    "SELECT feed, min(snapshot_id) AS first_fetch FROM snapshots GROUP BY feed"
)


def assert_min_auc(
    predictions: pd.DataFrame,
    label_col: str,
    score_col: str,
    thresholds: dict[int, float],
) -> None:
    """Assert that test-split ROC AUC meets each threshold whose minimum minority-class count is reached."""
    assert predictions[score_col].between(0, 1).all()
    test = predictions[predictions["split"] == "test"]
    positive = test[label_col].astype(bool)
    n_pos, n_neg = positive.sum(), (~positive).sum()
    for min_samples, min_auc in thresholds.items():
        if min(n_pos, n_neg) >= min_samples:
            assert (
                test[score_col].rank()[positive].sum() - n_pos * (n_pos + 1) / 2
            ) / (n_pos * n_neg) >= min_auc


def test_layout_classifier(spark, folder):
    result = models.layout_classifier(spark, folder).toArrow()
    expected_sql = f"""
        SELECT snapshot_id, feed,
            CASE WHEN layout IS NULL THEN 'unlabeled' WHEN first_fetch % 5 = 0 THEN 'test' ELSE 'train' END, layout
        FROM current_pages JOIN ({FIRST_FETCH_SQL}) USING (feed)
        LEFT JOIN (SELECT feed, min(layout) AS layout FROM sources GROUP BY feed HAVING count(DISTINCT layout) = 1)
            USING (feed)
        WHERE role = 'listing' AND body IS NOT NULL"""
    assert_same_rows(
        result.drop_columns("predicted"),
        run_sql(folder, with_sql_definitions(expected_sql)),
    )
    predictions = result.to_pandas()
    train_layouts = set(predictions[predictions["split"] == "train"].layout)
    test = predictions[
        (predictions["split"] == "test") & predictions.layout.isin(train_layouts)
    ]
    assert set(predictions.predicted) <= train_layouts
    assert (test.predicted == test.layout).sum() >= 0.9 * len(test)


def test_withdrawal_risk(spark, folder):
    result = models.withdrawal_risk(spark, folder).toArrow()
    expected_sql = """
        WITH shows AS (SELECT DISTINCT source, as_of, run_no, date, start_minute, title FROM ok_records),
            following AS (
                SELECT source, run_no - 1 AS run_no, as_of::DATE AS day, max(date) AS last FROM shows GROUP BY ALL)
        SELECT source, s.as_of, date, start_minute, title,
            CASE WHEN s.as_of IN (SELECT DISTINCT as_of FROM listings ORDER BY 1 DESC LIMIT 5)
                THEN 'test' ELSE 'train' END,
            again.as_of IS NULL
        FROM shows AS s JOIN following USING (source, run_no)
        LEFT JOIN (SELECT * REPLACE (run_no - 1 AS run_no) FROM shows) AS again
            USING (source, run_no, date, start_minute, title)
        WHERE date >= day AND date < last"""
    assert_same_rows(
        result.drop_columns("risk"), run_sql(folder, with_sql_definitions(expected_sql))
    )
    assert_min_auc(result.to_pandas(), "withdrawn", "risk", {50: 0.6, 500: 0.68})


def test_predict_withdrawal_risk_generalizes_to_held_out_run(spark):
    rng, rows = random.Random(6), []
    cancel_rates = {f"club{n}": 0.2 if n % 2 else 0.01 for n in range(20)}
    shows = [
        (club, f"Act {n}", TODAY + timedelta(20 + n))
        for club in cancel_rates
        for n in range(60)
    ]
    for run in range(5):
        rows += [
            listing(club, title, on=day, as_of=night(run)) for club, title, day in shows
        ]
        current_shows, shows = shows, [
            show for show in shows if rng.random() > cancel_rates[show[0]]
        ]
    rows += [
        listing("club0", "Past", on=TODAY, as_of=night(4)),
        listing("club0", None, as_of=night(5)),
    ]

    predictions = (
        predict_withdrawal_risk(frame(spark, "listings", rows * 2))
        .toArrow()
        .to_pandas()
    )
    keys = list(zip(predictions.source, predictions.title, predictions.date))
    assert_same_rows(keys, current_shows)
    labeled = predictions.assign(
        split="test", withdrawn=[key not in shows for key in keys]
    )
    assert_min_auc(labeled, "withdrawn", "risk", {0: 0.7})


def test_sold_out_model(spark, folder):
    result = models.sold_out_model(spark, folder).toArrow()
    expected_sql = f"""
        SELECT snapshot_id, pos,
            CASE WHEN sold_out IS NULL THEN 'unlabeled' WHEN first_fetch % 3 = 0 THEN 'test' ELSE 'train' END, sold_out
        FROM feed_events JOIN current_pages USING (snapshot_id) JOIN ({FIRST_FETCH_SQL}) USING (feed)
        WHERE wall_clock IS NOT NULL"""
    assert_same_rows(
        result.drop_columns("chance"),
        run_sql(folder, with_sql_definitions(expected_sql)),
    )
    assert_min_auc(result.to_pandas(), "sold_out", "chance", {50: 0.6, 500: 0.75})


def test_sold_out_model_meets_strictest_auc_threshold_on_largest_sample(
    spark, data_root
):
    predictions = (
        models.sold_out_model(spark, f"{data_root}/sf0.1").toArrow().to_pandas()
    )
    assert_min_auc(predictions, "sold_out", "chance", {0: 0.75})


def test_models_handle_single_class_and_single_source(spark, tmp_path):
    rows = [
        listing("a", "X", on=TODAY + timedelta(days), as_of=night(n))
        for n in range(8)
        for days in (20, 21)
    ]
    pages = [fetch("a", page.feed(("X", "2021-12-20T20:00:00")), snapshot_id=1)]
    folder = write_tables(
        tmp_path, listings=rows, snapshots=pages, sources=[source("a")]
    )
    assert {
        0 < row.risk < 0.5 for row in models.withdrawal_risk(spark, folder).collect()
    } == {True}
    assert rows_of(models.sold_out_model(spark, folder)) == [
        (1, 0, "unlabeled", None, 0.5)
    ]
    assert rows_of(models.venue_time_clusters(spark, folder)) == [("a", 2, 0)]
    assert rows_of(models.layout_classifier(spark, folder)) == [
        (1, "a", "train", "json_feed", "json_feed")
    ]


def test_venue_time_clusters(spark, folder):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    sets = run_sql(
        folder,
        with_sql_definitions(
            "SELECT DISTINCT source, date, start_minute FROM good_records"
        ),
    )
    for name, _, minute in rows_of(sets):
        hourly_counts[name][minute // 60] += 1
    rows = rows_of(models.venue_time_clusters(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, counts.sum()) for name, counts in hourly_counts.items()],
    )

    profiles = np.array([hourly_counts[name] / n_sets for name, n_sets, _ in rows])
    cluster_ids, assignments = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [profiles[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert ((profiles - centroids[assignments]) ** 2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.9


def test_approx_distinct_acts_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT city, date_trunc('month', date)::DATE AS month, count(DISTINCT act)
        FROM good_records JOIN active USING (source) WHERE act IS NOT NULL GROUP BY ROLLUP (city, month)"""
    exact_counts = {
        row[:2]: row[2]
        for row in rows_of(run_sql(folder, with_sql_definitions(exact_sql)))
    }
    estimates = rows_of(programme.approx_distinct_acts(spark, folder))
    assert_same_rows([row[:2] for row in estimates], exact_counts)
    assert all(
        abs(row[2] - exact_counts[row[:2]]) <= max(1, 0.05 * exact_counts[row[:2]])
        for row in estimates
    )


def generate_random_names(rng: random.Random, count: int) -> list[str]:
    def generate_word():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiouéö") for _ in range(3)
        ).title()

    return [f"{generate_word()} {generate_word()}" for _ in range(count)]


REDESIGNS = {
    "table": lambda days: "<table class=gigs>"
    + "".join(
        f"<tr><td>{act}</td><td>{label(start)}</td><td>{day:%m/%d/%Y}</td></tr>"
        for day in days
        for start, act in days[day]
    ),
    "sections": lambda days: "".join(
        f'<section class=night data-day="{day}">'
        + "".join(
            f"<div><b class=at>{label(start)} (doors 5 PM)</b><i class=who>{act}</i></div>"
            for start, act in days[day]
        )
        + "</section>"
        for day in days
    ),
    "cards": lambda days: "".join(
        f"<li class=gig><h2>{act}</h2><p class=when>{day:%a %b %d} at {label(start)}</p><p>Kitchen until 9 PM</p></li>"
        for day in days
        for start, act in days[day]
    ),
    "headings": lambda days: "".join(
        f"<h4>{day:%B %d, %Y}</h4>"
        + "".join(
            f'<li><u>{label(start)}</u><em id="{day}-{start}">{act}</em></li>'
            for start, act in days[day]
        )
        for day in days
    ),
    # Four decoy blocks match the times more cleanly than the shows do, so the correct time rule ranks fifth on its own.
    "decoys": lambda days: "".join(
        f"<aside>{''.join(f'<s class={css_class}>{label(start)}</s>' for day in days for start, _ in days[day])}</aside>"
        for css_class in "abcd"
    )
    + "".join(
        f"<div><h3>{act}</h3><b>{day}</b><p>The first note is played at {label(start)} sharp</p></div>"
        for day in days
        for start, act in days[day]
    ),
}


def test_learned_rules_apply_from_redesign_until_original_layout_parses_again(
    spark, tmp_path
):
    # Synthetic sites list 20 days before the redesign and more each night after; the extra days are never labels.
    rng, fetches, expected = random.Random(4), [], []
    designs = REDESIGNS | {"picture": lambda _: "<img class=poster>"}
    for site, render in designs.items():
        days = {
            TODAY + timedelta(n): list(zip((1170, 1320), generate_random_names(rng, 2)))
            for n in range(1, 31)
        }
        shows = [(day, start, act) for day in days for start, act in days[day]]
        old_html = page.dotted_list(
            *((f"{d.month}.{d.day}", label(start), act) for d, start, act in shows[:40])
        )
        fetches += [fetch(site, old_html), fetch(site, old_html, night(5))]
        for n in range(1, 5):
            listed_days = dict(list(days.items())[: 26 + n])
            fetches.append(
                fetch(
                    site,
                    f"<html class=new><h2>Gigs</h2>{render(listed_days)}</html>",
                    night(n),
                )
            )
            expected += [
                (site, night(n), *show)
                for show in shows
                if show[0] in listed_days and site in REDESIGNS
            ]
    pages_df = frame(spark, "snapshots", fetches)
    repair = LayoutRepair(
        pages_df,
        frame(spark, "sources", [source(site, "dotted_dates") for site in designs]),
    )
    assert_same_rows(repair.shows().drop("snapshot_id"), expected)

    repair.save_layouts(str(tmp_path))
    layouts = dict(named_layout(f"{path.stem}={path}") for path in tmp_path.iterdir())
    listings_df = extract_listings(
        pages_df,
        frame(spark, "sources", [source(site, site) for site in designs]),
        layouts,
    )
    error_rows = [
        (site, night(n), None, None, None) for site in REDESIGNS for n in (0, 5)
    ]
    assert_same_rows(
        listings_df.select("source", "as_of", "date", "start_minute", "title"),
        expected + error_rows,
    )

    rules = {(rule.feed, rule.field): rule for rule in repair.rules().collect()}
    assert len(rules) == 3 * len(designs) and {
        rule.n_known for rule in rules.values()
    } == {40}
    assert all(
        rule.shows_recovered == (rule.feed != "picture") == bool(rule.tag)
        for rule in rules.values()
    )
    assert (rules["table", "title"].tag, rules["table", "title"].child_no) == ("td", 0)
    assert rules["sections", "date"].attribute == "data-day"
    assert (rules["sections", "time"].classes, rules["sections", "time"].reader) == (
        "at",
        "first time",
    )


def test_learned_rules_generalize_to_later_runs_of_relaunched_sample_sites(
    spark, data_root
):
    data = DataFolder(spark, f"{data_root}/sf0.01")
    repair = LayoutRepair(
        read_table(spark, data.path("relaunch_pages"), SNAPSHOTS), data.sources
    )
    learned_rules = {
        (rule.feed, rule.as_of): rule
        for rule in repair.rules().where("tag IS NOT NULL").collect()
    }
    assert (
        len(learned_rules) >= 5
        and np.median([rule.shows_recovered for rule in learned_rules.values()]) >= 0.8
    )

    # Later runs are held out from training. Calendars change slowly, so each run should mostly match the previous one.
    shows_by_run = defaultdict(set)
    for feed, as_of, _, *show in rows_of(repair.shows()):
        shows_by_run[feed, as_of].add(tuple(show))
    is_retained = [
        show in shows_by_run[next_run]
        for prev_run, next_run in pairwise(sorted(shows_by_run))
        if next_run not in learned_rules
        for show in shows_by_run[prev_run]
        if show[0] > next_run[1].date()
    ]
    assert len(is_retained) >= 1000 and np.mean(is_retained) >= 0.8


def resolve_titles(spark, titles, **options) -> dict:
    df = frame(spark, "listings", [listing("a", title) for title in titles])
    return {
        row.title: row
        for row in resolve_acts(
            df, frame(spark, "sources", [source("a")]), **options
        ).collect()
    }


def test_resolve_acts_ignores_band_descriptions_and_allows_two_typos_in_long_names(
    spark,
):
    # The acts and both typos are synthetic.
    long_name = "The Incomparable Lemon Falls Municipal Brass Society"
    expected = {
        "Ann Lee's Big Band": "ann lee",
        "Bo Park’s Big Band": "bo park",
        "Cy Oh's Organ Trio": "cy oh",
        "Di Fox's Organ Trio": "di fox",
        "Ed Moss: Jazz Quartet": "ed moss",
        "Flo Reed: Jazz Quartet": "flo reed",
        "Gus Elm: Latin Jazz Quintet": "gus elm",
        "Hal Ash: Latin Jazz Quintet": "hal ash",
        "Ida Yew's Hot Swing Sextet": "ida yew",
        "Late Set: Jo Oak Trio": "jo oak",
    }
    misspelled = long_name.replace("Inc", "Ink").replace("Soc", "Sos")
    expected |= dict.fromkeys(
        [long_name, long_name.upper(), misspelled], long_name.lower()
    )
    assert {
        title: row.act
        for title, row in resolve_titles(spark, expected, max_name_length=None).items()
    } == expected


def test_resolve_acts_does_not_merge_acts_with_common_prefix(spark):
    expected = {
        "Mary Lou Williams Trio": "mary lou williams",
        "Mary Lou Baker Quartet": "mary lou baker",
        "The Bad Plus": "the bad plus",
        "The Bad Seeds": "the bad seeds",
        "New York Voices": "new york voices",
        "New York Jazz Quartet": "new york jazz",
        "Late Set: Ann Lee Trio": "ann lee",
        "Late Set: Bo Park Duo": "bo park",
        "8 PM - Ann Lee Trio": "ann lee",
        "10 PM - Bo Park Duo": "bo park",
        "Ann Brand Trio": "ann brand",
        "Ann Bland Duo": "ann bland",
        "!!!": "!!!",
    }
    assert {
        title: row.act for title, row in resolve_titles(spark, expected).items()
    } == expected


def test_resolve_acts_pairwise_precision_and_recall_on_variants_without_rules(spark):
    # Synthetic acts, many sharing their first two words, combined with synthetic series names and ensemble terms.
    rng, ground_truth = random.Random(8), {}
    prefixes = generate_random_names(rng, 10)
    names = generate_random_names(rng, 80)
    for act in (
        f"{rng.choice(prefixes)} {name}" if n % 2 else name
        for n, name in enumerate(names)
    ):
        work_title, (i, j) = generate_random_names(rng, 1)[0], sorted(
            rng.sample(range(len(act)), 2)
        )
        variants = [
            f"{act} {rng.choice(['Nonet', 'Collective', 'Kvartett'])}",
            f"Sunday Brunch: {act}",
            f"{work_title} — {act} Nonet",
            f"After Hours | {act} [sold out]",
            f"{act}: {work_title}",
            f"9:30pm {act} Collective",
            f"{act[:i]}q{act[i + 1 : j]}x{act[j + 1 :]}",
            f"An evening of {work_title} with {act}",
        ]
        band_variants = [f"{act}'s Big Band", f"{act}: Latin Jazz Quartet"]
        ground_truth |= dict.fromkeys(
            [act, *band_variants, *rng.sample(variants, 5)], act
        )
    resolved = resolve_titles(spark, ground_truth)
    confusion = Counter(
        (ground_truth[a] == ground_truth[b], resolved[a].act_id == resolved[b].act_id)
        for a, b in combinations(ground_truth, 2)
    )
    assert confusion[True, True] >= 0.98 * (
        confusion[True, True] + confusion[False, True]
    )
    assert confusion[True, True] >= 0.75 * (
        confusion[True, True] + confusion[True, False]
    )


def test_resolve_acts_maps_title_variants_to_canonical_act(spark):
    # Synthetic musicians, each with many title variants; the typos are synthetic too.
    rng, ground_truth = random.Random(5), {}
    leaders = generate_random_names(rng, 60)
    for leader in leaders:
        guest, other_guest = rng.sample(leaders, 2)
        typo_pos = rng.randrange(len(leader))
        variants = [
            leader,
            f"{leader.upper()}  Trio",
            f"{leader}, {guest} & {other_guest}",
            f"{leader} Band feat. {guest}",
        ]
        variants += [
            f"“Night Songs” feat. {leader}",
            f"{leader}:\nRiver Suite",
            f"{leader}’s Tin Garden",
            f"{leader} 🎺",
        ]
        variants += [
            f"{leader[:typo_pos]}{rng.choice(['', 'y'])}{leader[typo_pos + 1 :]} Qartet",
            f"{leader.split()[1]} 4piece",
        ]
        variants += [
            leader.replace("é", "e\N{COMBINING ACUTE ACCENT}").replace("ö", "o")
            + " Duo"
        ]
        ground_truth |= dict.fromkeys(variants, leader.lower())
    for similar_name in ("Anna Lindgren", "Anne Lindgren"):
        ground_truth |= dict.fromkeys(
            [f"{similar_name} {band}" for band in ("Duo", "Trio", "Sextet")],
            similar_name.lower(),
        )
    rows = [listing("a", title) for title in [*ground_truth, " TBA", ""]] + [
        listing("b", leaders[0]),
        listing("a", None),
    ]
    resolved_df = resolve_acts(
        frame(spark, "listings", rows),
        frame(spark, "sources", [source("a"), source("b", city="Elm")]),
    )

    resolved = resolved_df.collect()
    match_counts = Counter(
        row.act == ground_truth[row.title]
        for row in resolved
        if row.title in ground_truth
    )
    assert match_counts[True] >= 0.98 * match_counts.total()
    assert len({row.act_id for row in resolved if "Lindgren" in row.title}) == 2
    assert len({row.act_id for row in resolved if row.title == leaders[0]}) == 1
    assert {
        (row.act_id, row.method) for row in resolved if row.title not in ground_truth
    } == {(None, "placeholder")}
