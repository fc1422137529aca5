"""Cluster error messages by likely root cause, so that reports can rank causes rather than individual messages.

Clustering is unsupervised and language-independent:

1. Reduce each message to its key clause (``gist``): the most informative clause, with ids and numbers other than HTTP
   status codes masked. Boilerplate clauses, such as prefixes or stack traces, are identified by their high frequency.
2. Cluster key clauses that share a status code or differ only by one low-weight word.
3. Merge clusters that co-occur in the same ``occasion`` far more often than expected by chance, repeating until
   convergence. Clusters with different status codes are never merged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.log import is_series_log, is_error, log_day
from seriesmill.functions.text import squeeze_spaces
from seriesmill.operators.graph import connected_components
from seriesmill.operators.keyed import (
    earliest_per_key,
    latest_per_key,
    skew_join,
    union_by_name,
)
from seriesmill.operators.ordering import with_row_number
from seriesmill.sources.scratch import materialize, materialize_with_metrics

NO_MESSAGE = "no message"

# Matches an HTTP error status code after a keyword or at the start of a clause.
_STATUS_CODE_PATTERN = r"(?m:(?<=^|: |http |status |code |error ))[45]\d\d\b"
# Thresholds for ignoring a word: its maximum share of the clause's weight, and the minimum number of other words.
_LIGHT_SHARE, _OTHER_WORDS = 0.4, 3
# Thresholds for merging clusters: the multiplier on expected co-occurrences, and the minimum log-likelihood ratio.
_CHANCE_MARGIN, _EVIDENCE_BAR = 1.5, 6.0


def get_logged_errors(log_df: DataFrame) -> DataFrame:
    """Return errors from the store's log. ``occasion`` groups them by series and day, which tend to share a cause."""
    correlation_key = F.when(is_series_log(), F.xxhash64("series_id", log_day()))
    return log_df.filter(is_error()).select(
        correlation_key.alias("occasion"), "timestamp", "series_id", "message"
    )


def get_worker_errors(worker_errors_df: DataFrame) -> DataFrame:
    """Return deduplicated download worker errors. ``occasion`` identifies a task across all its attempts."""
    return worker_errors_df.distinct().selectExpr(
        "task_id AS occasion", "timestamp", "series_id", "message"
    )


def cluster_error_messages(
    errors_df: DataFrame, known_causes: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each message with its key clause, error count and cause, plus the cause's rank and total error count.

    A cause is named after its most frequent key clause. ``known_causes`` maps predefined cause names to regular
    expressions matched against lower-cased key clauses. The first match wins, and two known causes are never merged.
    """
    clustered_df = _with_cause(errors_df, known_causes or {})
    messages_df = clustered_df.groupBy("cause", "message").agg(
        F.min("gist").alias("gist"), F.count("*").alias("errors")
    )
    return messages_df.join(_aggregate_and_rank_causes(clustered_df), "cause").select(
        "cause_rank", "cause", "cause_errors", "gist", "message", "errors"
    )


def rank_error_causes(
    errors_df: DataFrame, known_causes: Mapping[str, str] | None = None
) -> DataFrame:
    """Rank causes by descending error count, with distinct key clause and series counts and first/last seen times."""
    ranked_df = _aggregate_and_rank_causes(
        _with_cause(errors_df, known_causes or {}),
        F.count_distinct("gist").alias("wordings"),
        F.count_distinct("series_id").alias("series"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return ranked_df.selectExpr("cause_rank", "* EXCEPT (cause_rank)")


def _aggregate_and_rank_causes(errors_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    causes_df = errors_df.groupBy("cause").agg(
        F.count("*").alias("cause_errors"), *extra_aggs
    )
    return with_row_number(causes_df, [F.desc("cause_errors"), "cause"], "cause_rank")


def _with_cause(errors_df: DataFrame, known_causes: Mapping[str, str]) -> DataFrame:
    errors_df = materialize(errors_df.withColumn("clauses", _split_clauses()), "errors")
    errors_df = materialize(
        skew_join(
            errors_df,
            _select_key_clauses(errors_df.select("clauses").distinct()),
            ["clauses"],
        ),
        "gists",
    )
    key_clause = F.col("gist")
    cause_matches = [
        F.when(key_clause.rlike(pattern), name)
        for name, pattern in known_causes.items()
    ]
    known_cause = F.coalesce(F.when(key_clause == "", NO_MESSAGE), *cause_matches)
    counts_df = errors_df.groupBy("gist").count().withColumn("known", known_cause)
    # An anchor is a known cause or status code. Equal anchors must share a cluster, and different anchors must not.
    anchored_df = counts_df.withColumn(
        "anchor", F.coalesce("known", F.regexp_substr(key_clause, F.lit(r"\d+")))
    )
    clauses_df, (num_clauses,) = materialize_with_metrics(
        anchored_df.withColumn("group", key_clause), "groups", F.count("*")
    )

    clauses_df = _merge_clusters(
        clauses_df, _build_similarity_edges(clauses_df, num_clauses)
    )
    cooccurrences_df = materialize(_meetings(errors_df), "meetings")
    while not (
        edges_df := materialize(
            _build_cooccurrence_edges(cooccurrences_df, clauses_df), "companions"
        )
    ).isEmpty():
        clauses_df = _merge_clusters(clauses_df, edges_df)
    cause_name = F.expr("coalesce(max(known), min(struct(-count, gist)).gist) AS cause")
    causes_df = skew_join(
        clauses_df, clauses_df.groupBy("group").agg(cause_name), ["group"]
    ).select("gist", "cause")
    return errors_df.join(materialize(causes_df, "causes"), "gist")


def _split_clauses() -> Column:
    """Split a message on line breaks and colons into distinct clauses with a word or status code, or ``['']``."""
    masked_message = F.replace(
        F.coalesce("message", F.lit("")), F.coalesce("series_id", F.lit("")), F.lit("#")
    )
    normalized = F.regexp_replace(F.lower(masked_message), r"\h+", " ")
    clauses = F.split(
        F.regexp_replace(
            normalized, rf"(?<!\w)(?!{_STATUS_CODE_PATTERN})[a-z_]*+\d\w*", "#"
        ),
        r":?\R|: ",
    )
    valid_clauses = F.filter(
        F.transform(F.array_distinct(clauses), squeeze_spaces),
        lambda clause: clause.rlike(r"[\p{L}\d]"),
    )
    return F.split(F.array_join(F.array_distinct(valid_clauses), "\n"), "\n")


def _select_key_clauses(clause_lists_df: DataFrame) -> DataFrame:
    """Select the most informative clause from each ``clauses`` array.

    Prefer, in order, a clause that has a status code, also occurs on its own, appears in the fewest arrays, has the
    most words, or comes last.
    """
    clauses_df = clause_lists_df.select(
        "clauses", F.posexplode("clauses").alias("place", "gist")
    )
    stats_df = clauses_df.groupBy("gist").agg(
        F.expr("min(size(clauses)) > 1 AS never_alone"), F.expr("count(*) AS contexts")
    )
    ranking_cols = {
        "lacks_status": ~F.col("gist").rlike(r"\d"),
        "brevity": -F.regexp_count("gist", F.lit(r"(?<!\S)\p{L}")),
        "from_end": -F.col("place"),
    }
    scored_df = skew_join(clauses_df, stats_df, ["gist"]).withColumns(ranking_cols)
    selected_df = earliest_per_key(
        scored_df,
        ["clauses"],
        ["lacks_status", "never_alone", "contexts", "brevity", "from_end"],
    )
    return selected_df.select("clauses", "gist")


def _build_similarity_edges(clauses_df: DataFrame, num_clauses: int) -> DataFrame:
    """Build edges between key clauses that share an anchor, or have none and differ by at most one low-weight word.

    Words are weighted by IDF. A clause's blocking keys are its word set and that set minus each low-weight word.
    Clauses are linked to the minimum clause per key, so the cost scales with the number of words rather than pairs.
    """
    words = F.array_distinct(F.regexp_extract_all("gist", F.lit(r"\p{L}+"), 0))
    words_df = clauses_df.filter("anchor IS NULL").select(
        "gist", F.explode(words).alias("word")
    )
    weighted_df = skew_join(
        words_df,
        words_df.groupBy("word").agg(
            F.log1p(num_clauses / F.count("*")).alias("weight")
        ),
        ["word"],
    )
    clause_aggs = {
        "whole": F.bit_xor(F.xxhash64("word")),
        "of_gist": F.sum("weight"),
        "words": F.count("*"),
    }
    weighted_df = weighted_df.withColumns(
        {
            name: agg.over(Window.partitionBy("gist"))
            for name, agg in clause_aggs.items()
        }
    )
    low_weight_hash_sql = f"if(weight <= {_LIGHT_SHARE} * of_gist AND words > {_OTHER_WORDS}, xxhash64(word), 0)"
    keyed_df = union_by_name(
        weighted_df.selectExpr(
            "gist AS source",
            f"explode(array(whole, whole ^ {low_weight_hash_sql})) AS key",
        ),
        clauses_df.filter("anchor IS NOT NULL").selectExpr(
            "gist AS source", "xxhash64(true, anchor) AS key"
        ),
    )
    return skew_join(
        keyed_df, keyed_df.groupBy("key").agg(F.min("source").alias("target")), ["key"]
    )


def _meetings(errors_df: DataFrame) -> DataFrame:
    """Count co-occurrences of each ``occasion``'s ``first`` key clause with each ``later`` one, including itself."""
    occurrences = errors_df.filter("occasion IS NOT NULL AND gist != ''").groupBy(
        "occasion", "gist"
    )
    occurrences = occurrences.agg(
        F.min("timestamp").alias("since"), F.count("*").alias("times")
    )
    first_clauses_df = earliest_per_key(
        occurrences, ["occasion"], ["since", "gist"]
    ).selectExpr("occasion", "gist AS first")
    pairs_df = skew_join(occurrences, first_clauses_df, ["occasion"]).filter(
        "gist != first OR times > 1"
    )
    return pairs_df.groupBy("first", F.col("gist").alias("later")).agg(
        F.count("*").alias("met")
    )


def _build_cooccurrence_edges(
    cooccurrences_df: DataFrame, clauses_df: DataFrame
) -> DataFrame:
    """Build an edge from each unanchored cluster to the cluster it co-occurs with most significantly, if any.

    Anchored clusters have no outgoing edges, so no path can connect two different anchors.
    """
    for side in ("first", "later"):
        joined_df = cooccurrences_df.join(
            clauses_df.selectExpr(f"gist AS {side}", "group"), side
        )
        cooccurrences_df = joined_df.drop(side).withColumnRenamed("group", side)
    bidirectional_sql = "stack(2, first, later, met, 0L, later, first, 0L, met) AS (source, target, led, came)"
    sum_aggs = F.sum("led").alias("led"), F.sum("came").alias("came")
    pairs_df = (
        cooccurrences_df.selectExpr(bidirectional_sql)
        .groupBy("source", "target")
        .agg(*sum_aggs)
    )
    pairs_df, (total,) = materialize_with_metrics(pairs_df, "pairs", F.sum("led"))
    marginals_df = pairs_df.groupBy("source").agg(*sum_aggs)
    for side in ("source", "target"):
        pairs_df = skew_join(
            pairs_df, marginals_df.toDF(side, f"{side}_led", f"{side}_came"), [side]
        )
    expected = F.expr(
        "double(source_led) * target_came + double(source_came) * target_led"
    ) / F.lit(total)
    observed = F.expr("led + came")
    baseline = expected * _CHANCE_MARGIN
    log_likelihood_ratio = F.when(
        observed > baseline, observed * F.log(observed / baseline) - observed + baseline
    )
    significant_df = pairs_df.withColumn("evidence", log_likelihood_ratio).filter(
        f"source != target AND evidence >= {_EVIDENCE_BAR}"
    )
    unanchored_df = significant_df.join(
        clauses_df.filter("anchor IS NOT NULL").selectExpr("group AS source"),
        "source",
        "left_anti",
    )
    return latest_per_key(
        unanchored_df.select("source", "target", "evidence"),
        ["source"],
        ["evidence", "target"],
    )


def _merge_clusters(clauses_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    joined_df = clauses_df.join(
        connected_components(edges_df).withColumnRenamed("node", "group"),
        "group",
        "left",
    )
    return materialize(
        joined_df.withColumn("group", F.coalesce("component", "group")).drop(
            "component"
        ),
        "groups",
    )
