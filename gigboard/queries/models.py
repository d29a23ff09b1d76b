"""Queries that fit models on the input tables and apply them to the same tables."""

from pyspark.sql import DataFrame, SparkSession

from gigboard.models import act_resolution as acts
from gigboard.models import layout_classifier as classifier
from gigboard.models import outcomes, venue_clusters
from gigboard.models.induction import Induction, page_cells
from gigboard.models.layout_rules import LayoutRepair
from gigboard.plans.discovery import discover_calendars
from gigboard.plans.recovery import recover_redesigned_runs
from gigboard.sources.archive import read_archive
from gigboard.sources.tables import DataFolder
from gigboard.workspace import scratch_folder, stage


def layout_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the layout of each listing page."""
    data = DataFolder(spark, folder)
    return classifier.layout_classifier(data.snapshots, data.sources)


def withdrawal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each show is removed from its calendar by the next run."""
    return outcomes.withdrawal_risk(DataFolder(spark, folder).listings)


def shows_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next-run withdrawal probability of each upcoming show on the current calendars."""
    return outcomes.predict_withdrawal_risk(DataFolder(spark, folder).listings)


def sold_out_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each ticket feed event is sold out."""
    data = DataFolder(spark, folder)
    return outcomes.sold_out_model(data.snapshots, data.sources)


def venue_time_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster venues by the start hours of their sets."""
    return venue_clusters.venue_time_clusters(DataFolder(spark, folder).listings)


def layout_rule_learning(spark: SparkSession, folder: str) -> DataFrame:
    """Learn new title, date and time extraction rules for each site whose redesign broke extraction."""
    data = DataFolder(spark, folder)
    return LayoutRepair(data.snapshots, data.sources).rules()


def redesign_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover shows from redesigned pages using the learned rules."""
    data = DataFolder(spark, folder)
    return LayoutRepair(data.snapshots, data.sources).shows()


def relaunch_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the shows of each redesigned run in `relaunch_pages`, using rules learned from earlier shows."""
    data = DataFolder(spark, folder)
    out = scratch_folder(spark, "recovery")
    return recover_redesigned_runs(
        spark, data.path("relaunch_pages"), data.path("sources"), out
    )


def calendar_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the shows of each crawl in `relaunch_pages` without predefined layouts or earlier shows."""
    data = DataFolder(spark, folder)
    out = scratch_folder(spark, "discovery")
    return discover_calendars(
        spark, data.path("relaunch_pages"), data.path("sources"), out
    )


def site_designs(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the rules that locate times, dates, titles and detail page links for each crawl in `relaunch_pages`."""
    snapshots = read_archive(spark, DataFolder(spark, folder).path("relaunch_pages"))
    return Induction(stage(page_cells(snapshots), "cells")).rules()


def act_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each title to its act (entity resolution)."""
    data = DataFolder(spark, folder)
    return acts.resolve_acts(data.listings, data.sources)
