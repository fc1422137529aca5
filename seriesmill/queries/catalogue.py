"""Queries for the category graph, the catalogue crawl and series lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import catalogue, crawl, links
from seriesmill.plans import catalogue as jobs
from seriesmill.portal import ROOT_URL
from seriesmill.queries.standard import SUBCATEGORY_URL
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import CATALOGUE_FILES, CATEGORY_PAGES, SERIES_CATALOGUE
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store


def _read_category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(CATEGORY_PAGES)


def _traverse_from_root(spark: SparkSession, data_dir: str) -> jobs.PortalTraversal:
    return jobs.traverse_portal(
        _read_category_pages(spark, data_dir), ROOT_URL, new_scratch_path(spark, "walk")
    )


def series_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct series links from usable category pages."""
    return (
        links.series_links(_read_category_pages(spark, data_dir))
        .drop("fetched_at")
        .distinct()
    )


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the edges of the category graph: pagination links and links to other categories."""
    return links.extract_category_links(
        _read_category_pages(spark, data_dir)
    ).distinct()


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pages that are linked but unreadable, so that they can be refetched."""
    return links.find_dangling_links(_read_category_pages(spark, data_dir))


def category_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page reachable from the root, with its depth, visit order and parent page."""
    return crawl.get_visit_order(_traverse_from_root(spark, data_dir).walk)


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise crawl progress by depth: pages visited and pending, links seen and series found."""
    traversal = _traverse_from_root(spark, data_dir)
    return crawl.summarise_progress_by_depth(traversal.walk, traversal.series_links)


def catalogue_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue of all series reachable from the root, read back from the crawl's CSV output."""
    return jobs.crawl_catalogue(
        Landing(spark, data_dir), new_scratch_path(spark, "crawl")
    ).catalogue


def catalogue_crawl_from_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue of series reachable from one category, to refresh that subtree."""
    return jobs.crawl_catalogue(
        Landing(spark, data_dir), new_scratch_path(spark, "crawl"), SUBCATEGORY_URL
    ).catalogue


def crawl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for a full crawl: pages visited, and series found before and after deduplicating by id."""
    return jobs.crawl_catalogue(
        Landing(spark, data_dir), new_scratch_path(spark, "crawl")
    ).totals


def pagination_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visited page to the first page of its listing, to which its series should be attributed."""
    traversal = _traverse_from_root(spark, data_dir)
    return crawl.find_pagination_roots(
        traversal.walk, crawl.build_catalogue(traversal.walk, traversal.series_links)
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and stored series under each category, including its subcategories."""
    traversal = _traverse_from_root(spark, data_dir)
    return crawl.compute_subtree_totals(
        traversal.walk, traversal.series_links, Store(spark, data_dir).metadata()
    )


def unreachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unreachable landed pages into connected components, with the series that the crawl misses on them."""
    traversal = _traverse_from_root(spark, data_dir)
    return crawl.islands(
        _read_category_pages(spark, data_dir),
        traversal.graph,
        traversal.walk,
        traversal.series_links,
    )


def catalogue_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all saved series lists, regardless of each file's id column name."""
    return jobs.read_lists(
        Landing(spark, data_dir).read(CATALOGUE_FILES), new_scratch_path(spark, "lists")
    ).drop("saved_at")


def catalogue_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots from interrupted crawls and manually created lists into a single catalogue."""
    return jobs.merge_lists(
        Landing(spark, data_dir).read(CATALOGUE_FILES), new_scratch_path(spark, "lists")
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a fresh crawl against the current series list to find added, removed and renamed series."""
    traversal = _traverse_from_root(spark, data_dir)
    crawled_df = crawl.build_catalogue(traversal.walk, traversal.series_links)
    return catalogue.diff_series_list(
        Landing(spark, data_dir).read(SERIES_CATALOGUE), crawled_df
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store's coverage of the current series list and the low-quality entry count per listing page."""
    store = Store(spark, data_dir)
    return catalogue.compute_list_coverage(
        Landing(spark, data_dir).read(SERIES_CATALOGUE),
        store.metadata(),
        store.values(),
    )
