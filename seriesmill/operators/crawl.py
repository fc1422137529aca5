"""Traverse the category graph and derive the catalogue and portal structure reports from the traversal.

A *traversal* has one row per visited page: its ``url``, ``depth`` and ``parent``, its sort key within that depth
(``turn``), the first page of its paginated listing (``head``), and its offset from that page (``steps``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.graph import breadth_first_search, connected_components
from seriesmill.operators.keyed import skew_join, union_by_name
from seriesmill.operators.links import LINK_ORDER
from seriesmill.operators.ordering import with_row_number
from seriesmill.operators.screening import is_usable
from seriesmill.operators.trees import Tree
from seriesmill.session import run_concurrently
from seriesmill.sources.scratch import materialize


def get_readable_pages(category_pages: DataFrame) -> DataFrame:
    """Return the distinct URLs that have a usable fetch."""
    return category_pages.filter(is_usable()).select("url").distinct()


def build_link_graph(category_pages: DataFrame, category_links: DataFrame) -> DataFrame:
    """Build the edges between readable pages, deduplicated across fetches; ``hop`` encodes each pair's first link."""
    # Flip the sign bit so that the hex strings sort in numeric order.
    hop_expr = "lpad(hex(first.fetch_id ^ shiftleft(1L, 63)), 16, '0') || lpad(hex(first.link_no), 8, '0') AS hop"
    page_pairs = category_links.groupBy("page_url", "url").agg(
        F.min(F.struct(*LINK_ORDER)).alias("first"),
        F.bool_or(F.col("kind") == "next").alias("continues"),
    )
    edges = skew_join(page_pairs, get_readable_pages(category_pages), ["url"], "inner")
    return edges.selectExpr(
        "page_url AS source", "url AS target", hop_expr, "continues"
    )


def traverse_categories(
    category_pages: DataFrame, graph: DataFrame, start_url: str, checkpoint_dir: str
) -> DataFrame:
    """Traverse a materialized link graph from ``start_url``. Return no rows if the start page isn't readable."""
    start = get_readable_pages(category_pages.filter(F.col("url") == start_url)).toDF(
        "node"
    )
    return breadth_first_search(start, graph, checkpoint_dir).withColumnRenamed(
        "node", "url"
    )


def get_visit_order(traversal: DataFrame) -> DataFrame:
    """Return each visited page with its depth, breadth-first visit number and parent URL."""
    return with_row_number(traversal, ["depth", "turn"], "visit_no").selectExpr(
        "url", "depth", "visit_no", "parent AS parent_url"
    )


def get_visited_links(traversal: DataFrame, links: DataFrame) -> DataFrame:
    """Return the series links on visited pages, with their page's ``depth`` and ``turn``."""
    return links.join(
        traversal.selectExpr("url AS page_url", "depth", "turn"), "page_url"
    )


def build_catalogue(traversal: DataFrame, links: DataFrame) -> DataFrame:
    """Return the first link to each series in traversal order, with the series' distinct URL count as ``addresses``."""
    link = F.struct("depth", "turn", *LINK_ORDER, "name", "url", "page_url")
    return (
        get_visited_links(traversal, links)
        .groupBy("series_id")
        .agg(F.min(link).alias("first"), F.count_distinct("url").alias("addresses"))
        .selectExpr(
            "series_id",
            "first.name",
            "first.url",
            "first.page_url AS source_category",
            "addresses",
        )
    )


def summarise_progress_by_depth(traversal: DataFrame, links: DataFrame) -> DataFrame:
    """Count visited and remaining pages, series links, and cumulative distinct URLs and series ids per depth."""
    visited_links = get_visited_links(
        traversal, links.select(*LINK_ORDER, "page_url", "series_id", "url").distinct()
    )
    link_counts = materialize(
        visited_links.groupBy("series_id", "url", "depth").agg(
            F.count("*").alias("links")
        ),
        "links",
    )

    def get_first_seen_depths(column: str, metric_name: str) -> DataFrame:
        return (
            link_counts.groupBy(column)
            .agg(F.min("depth").alias("depth"))
            .select("depth", F.lit(1).alias(metric_name))
        )

    metrics = union_by_name(
        traversal.select("depth", F.lit(1).alias("pages")),
        link_counts.select("depth", "links"),
        get_first_seen_depths("url", "urls"),
        get_first_seen_depths("series_id", "series"),
    )
    depth_totals = metrics.groupBy("depth").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]]
    )
    # Unpartitioned windows are safe here because there is only one row per depth.
    cumulative_window = Window.orderBy("depth")
    remaining_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    return depth_totals.select(
        "depth",
        "pages",
        F.sum("pages").over(cumulative_window).alias("pages_so_far"),
        F.zeroifnull(F.sum("pages").over(remaining_window)).alias("pages_left"),
        "links",
        F.sum("urls").over(cumulative_window).alias("urls_so_far"),
        F.sum("series").over(cumulative_window).alias("series_so_far"),
    )


def find_pagination_roots(traversal: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each visited page with its listing's first page, its page number and its count of newly found series."""
    series_counts = catalogue.groupBy(F.col("source_category").alias("url")).count()
    return traversal.join(series_counts, "url", "left").selectExpr(
        "url",
        "head AS root_category",
        "steps + 1 AS page_no",
        "zeroifnull(count) AS series_found",
    )


def compute_subtree_totals(
    traversal: DataFrame, links: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count the pages, distinct series and stored series in the subtree rooted at each visited page."""
    pages = traversal.withColumnRenamed("url", "node")
    tree = Tree.of(pages, height=traversal.agg(F.max("depth")).first()[0] or 0)
    page_series = (
        links.filter("series_id != ''")
        .selectExpr("page_url AS node", "series_id AS item")
        .distinct()
    )
    stored_series = metadata.selectExpr("series_id AS item", "1L AS stored")
    page_series = page_series.join(pages, "node", "left_semi").join(
        stored_series, "item", "left"
    )
    page_series = page_series.selectExpr(
        "node", "item", "1L AS total", "zeroifnull(stored) AS stored"
    )
    subtree_sizes = tree.subtree_sums(pages.selectExpr("node", "1 AS size"))
    write_jobs = partial(materialize, page_series, "listed"), partial(
        materialize, subtree_sizes, "sizes"
    )
    page_series, subtree_sizes = run_concurrently(traversal.sparkSession, *write_jobs)
    return (
        pages.join(subtree_sizes, "node")
        .join(page_series.groupBy("node").count(), "node", "left")
        .join(
            tree.distinct_sums(page_series, tree.places(subtree_sizes)), "node", "left"
        )
        .select(
            "node", "depth", "size", *map(F.zeroifnull, ("count", "total", "stored"))
        )
        .toDF("url", "depth", "pages", "own_series", "total_series", "stored_series")
    )


def islands(
    category_pages: DataFrame, graph: DataFrame, traversal: DataFrame, links: DataFrame
) -> DataFrame:
    """Group readable but unvisited pages into connected components and count each page's unreachable series."""
    unvisited_pages = get_readable_pages(category_pages).join(
        traversal, "url", "left_anti"
    )
    # A visited source implies a visited target, so filtering on the target leaves only edges between unvisited pages.
    unvisited_edges = graph.join(
        traversal.selectExpr("url AS target"), "target", "left_anti"
    )
    components = connected_components(unvisited_edges).withColumnRenamed("node", "url")
    island_pages = unvisited_pages.join(components, "url", "left").select(
        "url", F.coalesce("component", "url").alias("island")
    )
    island_pages = materialize(island_pages, "islands")
    island_sizes = island_pages.groupBy("island").agg(F.count("*").alias("island_size"))

    # Visited pages get a null url, so they collapse into one row per series.
    series_pages = (
        links.filter("series_id != ''")
        .drop("url")
        .join(island_pages, F.expr("page_url = url"), "left")
    )
    series_pages = materialize(
        series_pages.select("series_id", "url").distinct(), "places"
    )
    unreachable_counts = (
        series_pages.join(
            series_pages.filter("url IS NULL").select("series_id"),
            "series_id",
            "left_anti",
        )
        .groupBy("url")
        .count()
    )
    return (
        skew_join(island_pages, island_sizes, ["island"])
        .join(unreachable_counts, "url", "left")
        .select(
            "url", "island", "island_size", F.zeroifnull("count").alias("lost_series")
        )
    )
