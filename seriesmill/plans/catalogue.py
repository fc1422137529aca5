"""Build the series catalogue by crawling the landed category pages or by merging saved lists."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators import catalogue, crawl, screening
from seriesmill.operators.keyed import combine_aggregates
from seriesmill.operators.links import extract_all_links
from seriesmill.portal import ROOT_URL
from seriesmill.session import run_concurrently
from seriesmill.sources import files
from seriesmill.sources.csv_files import checkpoint_csv, write_csv
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import CATALOGUE_FIELDS, CATEGORY_PAGES, SERIES_PAGES
from seriesmill.sources.scratch import saved, written

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Crawl:
    """The written catalogue and a summary row with ``pages_visited``, ``addresses_found`` and ``series_found``."""

    catalogue: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class PortalTraversal:
    """The link graph of the category pages, its traversal, and the series links from all pages."""

    graph: DataFrame
    walk: DataFrame
    series_links: DataFrame


def screen_pages(landing: Landing, output: str) -> DataFrame:
    """Write every page fetch's state to ``<output>/states``, and the unusable ones to ``<output>/quarantine``."""
    classified_df = screening.classify_page_fetches(
        landing.read(CATEGORY_PAGES), landing.read(SERIES_PAGES)
    )
    states = written(classified_df, f"{output}/states")
    written(states.filter("state != 'usable'"), f"{output}/quarantine")
    return states


def traverse_portal(
    pages: DataFrame, start_url: str, checkpoint_dir: str
) -> PortalTraversal:
    """Parse the pages once and traverse them, saving progress to ``checkpoint_dir`` so an interrupted run resumes."""
    files.claim_job_folder(
        pages.sparkSession, checkpoint_dir, f"a walk from {start_url}"
    )
    links = saved(extract_all_links(pages), f"{checkpoint_dir}/links")
    graph = saved(
        crawl.build_link_graph(pages, links.filter("kind != 'series'")),
        f"{checkpoint_dir}/graph",
    )
    series_links = (
        links.filter("kind = 'series'")
        .withColumnRenamed("target_id", "series_id")
        .drop("kind")
    )
    return PortalTraversal(
        graph,
        crawl.traverse_categories(pages, graph, start_url, checkpoint_dir),
        series_links,
    )


def crawl_catalogue(landing: Landing, output: str, start_url: str = ROOT_URL) -> Crawl:
    """Crawl the category pages from ``start_url`` and write the deduplicated series to ``<output>/catalogue``.

    Blocked and failed fetches are written to ``<output>/quarantine``. Rerunning with the same output skips completed
    steps, so an interrupted crawl resumes; use a new directory to start from scratch.
    """
    pages = landing.read(CATEGORY_PAGES)
    unusable_df = screening.get_unusable_fetches(pages)
    traversal, _ = run_concurrently(
        landing.spark,
        lambda: traverse_portal(pages, start_url, f"{output}/progress"),
        lambda: saved(unusable_df, f"{output}/quarantine"),
    )
    series = saved(
        crawl.build_catalogue(traversal.walk, traversal.series_links),
        f"{output}/progress/series",
    )
    totals = combine_aggregates(
        traversal.walk.agg(F.count("*").alias("pages_visited")),
        series.agg(
            F.zeroifnull(F.sum("addresses")).alias("addresses_found"),
            F.count("*").alias("series_found"),
        ),
    )
    catalogue_df, metrics = run_concurrently(
        landing.spark,
        lambda: checkpoint_csv(
            series.select(*CATALOGUE_FIELDS), catalogue_path(output)
        ),
        totals.first,
    )
    logger.info("Crawl from %s: %s", start_url, metrics.asDict())
    if not files.exists(landing.spark, f"{output}/totals.json"):
        files.write_text(
            landing.spark, f"{output}/totals.json", json.dumps(metrics.asDict())
        )
    return Crawl(catalogue_df, totals)


def catalogue_path(output: str) -> str:
    return f"{output}/catalogue"


def read_lists(list_files: DataFrame, output: str) -> DataFrame:
    """Parse saved lists into records, writing files that yield none to ``<output>/quarantine`` with the reason.

    ``list_files`` is the ``catalogue_files`` table or a directory of CSV files loaded by ``read_list_files``.
    """
    written(catalogue.find_unreadable_files(list_files), f"{output}/quarantine")
    return catalogue.parse_file_records(list_files)


def merge_lists(list_files: DataFrame, output: str) -> DataFrame:
    """Merge crawl snapshots and manual lists into ``<output>/catalogue``, keeping the first record per series."""
    return write_csv(
        catalogue.merge_snapshots(read_lists(list_files, output)),
        catalogue_path(output),
    )
