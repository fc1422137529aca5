"""Tests for inferring error causes from the errors alone. All messages are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from seriesmill.models import error_causes
from seriesmill.queries import all_queries
from seriesmill.sources.schemas import UPDATE_LOG, WORKER_ERRORS
from tests.support.tables import NOW, ago, create_df, collect_sorted_tuples

MESSAGE_TEMPLATES = {
    "key": [
        "Invalid API key",
        "Schlüssel abgelaufen",
        "HTTP 403",
        "Credentials of user {} were revoked",
    ],
    "gone": ["HTTP 404", "Nothing lives at shelf {}", "Dataset withdrawn"],
    "server": ["HTTP 500", "Backend {} crashed", "Server error 500"],
    "calls": ["API quota exceeded", "Slow down for {} s"],
    "disk": [
        "Disk quota exceeded",
        "Permission denied: /data/store",
        "Only {} blocks free",
    ],
}
WRAPPER_TEMPLATES = [
    "{}",
    "{}",
    "Try 2: {}",
    "Traceback:\n  frame 17\n  frame 4\nraised: {}",
    "WORKER GAVE UP: {} ",
]


def pairs(cluster_sizes: Counter) -> int:
    return sum(size * (size - 1) for size in cluster_sizes.values())


def test_clusters_unseen_messages_by_cooccurrence(spark):
    rng, rows, true_causes = random.Random(4), [], {}
    for task in range(900):
        primary_cause = rng.choice(list(MESSAGE_TEMPLATES))
        for attempt in range(rng.randint(1, 4)):
            cause = (
                primary_cause
                if rng.random() < 0.85
                else rng.choice(list(MESSAGE_TEMPLATES))
            )
            message = rng.choice(WRAPPER_TEMPLATES).format(
                rng.choice(MESSAGE_TEMPLATES[cause]).format(rng.randrange(600))
            )
            true_causes[message] = cause
            is_generic = rng.random() < 0.05
            rows.append(
                (
                    len(rows),
                    task,
                    ago(seconds=-attempt),
                    "A1",
                    "Something broke" if is_generic else message,
                )
            )
    errors_df = error_causes.get_worker_errors(
        create_df(spark, WORKER_ERRORS, rows + rows[:50])
    )
    clustered_rows = collect_sorted_tuples(
        error_causes.cluster_error_messages(errors_df), "message", "cause", "errors"
    )
    assert sum(count for *_, count in clustered_rows) == len(rows)

    label_pairs = [
        (true_causes[message], cause)
        for message, cause, count in clustered_rows
        if message in true_causes
        for _ in range(count)
    ]
    true_positives = pairs(Counter(label_pairs))
    recall, precision = (
        true_positives / pairs(Counter(labels)) for labels in zip(*label_pairs)
    )
    assert precision >= 0.95 and recall >= 0.95
    unrelated_messages = {"HTTP 403", "HTTP 404", "HTTP 500", "Something broke"}
    assert (
        len(
            {
                cause
                for message, cause, _ in clustered_rows
                if message in unrelated_messages
            }
        )
        == 4
    )


def test_clusters_by_status_code_token_weight_and_known_cause_without_cooccurrence(
    spark,
):
    expected_clusters = [
        [
            "Page load gave up after 30 s",
            "Read timed out",
            "TIMEOUT while loading A1",
            "Task failed\n\nRead timed out",
        ],
        ["Request refused with status 403", "403 Forbidden: /series/A1"],
        ["Request refused with status 429"],
        [
            "Checksum mismatch in chunk 7",
            "checksum mismatch in block 9",
            "Fatal checksum mismatch in block 2",
        ],
        [
            "Licence key expired",
            "Task failed\n  at line 3\n  at line 9\nCaused by: Licence key expired",
        ],
        ["Session key expired"],
        ["", None],
    ]
    messages = [message for cluster in expected_clusters for message in cluster]
    log_df = create_df(
        spark,
        UPDATE_LOG,
        [(n, NOW, "A1", "UPDATE", "ERROR", text) for n, text in enumerate(messages)],
    )
    errors_df = error_causes.get_logged_errors(log_df)
    known_causes = {"timeout": "timed? ?out|gave up"}
    clusters = defaultdict(set)
    for cause, message in collect_sorted_tuples(
        error_causes.cluster_error_messages(errors_df, known_causes), "cause", "message"
    ):
        clusters[cause].add(message)
    assert set(map(frozenset, clusters.values())) == set(
        map(frozenset, expected_clusters)
    ) and clusters["timeout"] == set(expected_clusters[0])
    ranking = collect_sorted_tuples(
        error_causes.rank_error_causes(errors_df, known_causes),
        "cause_rank",
        "cause_errors",
    )
    assert ranking == list(
        enumerate(sorted(map(len, expected_clusters), reverse=True), 1)
    )
