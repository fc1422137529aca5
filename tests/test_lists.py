"""Tests for CSV series lists and the metadata extracts built from them. Malformed lists are synthetic."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from seriesmill.operators.catalogue import parse_file_records
from seriesmill.plans import extract
from seriesmill.plans.catalogue import read_lists
from seriesmill.sources.csv_files import (
    find_id_column,
    read_list_files,
    read_records,
    read_series_list,
    write_csv,
)
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import CATALOGUE_FILES, SERIES_CATALOGUE
from tests.support import plain_queries
from tests.support.faults import InjectedFailure, stop_at_call
from tests.support.portal import ACCESS_DENIED_HTML, make_series_page
from tests.support.tables import (
    NOW,
    ago,
    assert_same_rows,
    create_df,
    read_tables,
    collect_sorted_tuples,
    write_tables,
)


def test_parsing_random_lists_matches_reference_csv_parser(spark):
    rng = random.Random(4)
    headers = [
        "series_id",
        "name",
        "url",
        "source_category",
        "ID",
        '"Series ID"',
        "guide",
        "code",
        "",
    ]
    fields = [
        "A",
        "b c",
        " d ",
        "",
        '""',
        '"e,f"',
        '"g\nh"',
        '"i\r\n\r\nj"',
        '"k ""l"""',
        '""""',
        '5" pipe',
        "ž\\",
    ]

    def generate_csv() -> str:
        records = [rng.choices(headers, k=rng.randint(1, 5))]
        records += [
            rng.choices(fields, k=rng.randint(0, 6)) for _ in range(rng.randint(0, 6))
        ]
        return rng.choice(["\n", "\r\n"]).join(map(",".join, records)) + rng.choice(
            ["", "\n", "\n\n", '\n"open']
        )

    files = [
        dict(
            file_id=file_id, file_name="list.csv", saved_at=NOW, content=generate_csv()
        )
        for file_id in range(1500)
    ]
    expected = plain_queries.catalogue_files_read({"catalogue_files": files})
    assert_same_rows(
        parse_file_records(create_df(spark, CATALOGUE_FILES, files)).drop("saved_at"),
        expected,
    )


def test_reads_list_directory_and_quarantines_invalid_files(spark, tmp_path):
    contents = {
        "a.csv": "\N{ZERO WIDTH NO-BREAK SPACE}name,ID\r\nOne,A\r\n",
        "b.csv": "code\nB\n",
        "c.csv": 'id\n"C',
        "d.csv": "\n",
        "e.txt": "id\nE",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    records_df = read_lists(
        read_list_files(spark, str(tmp_path)), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(
        records_df, "file_id", "row_no", "series_id", "name"
    ) == [(1, 1, "A", "One")]
    quarantined_files = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "file_name", "reason"
    )
    assert quarantined_files == [
        ("b.csv", "no_id_column"),
        ("c.csv", "open_quote"),
        ("d.csv", "no_content"),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        *',"\\ \t#',
        "\n",
        "\r\n",
        "\r",
        "\0",
        "a",
        "é",
        "😀",
        "null",
        "series_id",
    ]

    def generate_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        )

    df = create_df(
        spark,
        SERIES_CATALOGUE,
        [
            (
                line_no,
                generate_text(),
                generate_text(),
                generate_text(),
                generate_text(),
            )
            for line_no in range(3000)
        ],
    )
    df = df.select("series_id", "name", "line_no", "url", "source_category")
    assert_same_rows(write_csv(df, str(tmp_path / "list")), df)
    with pytest.raises(FileExistsError):
        write_csv(df, str(tmp_path / "list"))


def test_large_list_is_split_across_partitions_unless_multiline(spark, tmp_path):
    series_name_by_file = {
        "a.csv": 'Rates, "real"',
        "b 100%é.csv": "two\nlines",
        "c.csv": "ž",
    }
    records_by_file = {
        file: [(f"{file}{n * 7919 % 3000}", name) for n in range(3000)]
        for file, name in series_name_by_file.items()
    }
    for file, records in records_by_file.items():
        with (tmp_path / file).open("w", newline="", encoding="utf-8") as handle:
            csv.writer(handle).writerows([("id", "name"), *records])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")

    partitions_df = (
        read_records(session, str(tmp_path))
        .select("name", F.spark_partition_id())
        .distinct()
    )
    is_split = dict(partitions_df.groupBy("name").agg(F.count("*") > 1).collect())
    assert is_split == {name: "\n" not in name for name in series_name_by_file.values()}
    ordered_records = [
        record for records in records_by_file.values() for record in records
    ]
    lines = collect_sorted_tuples(
        read_series_list(session, str(tmp_path)), "line_no", "series_id", "name"
    )
    assert lines == [
        (line_no, *record) for line_no, record in enumerate(ordered_records, 1)
    ]


def test_find_id_column_prefers_series_id_then_first_name_containing_id():
    assert find_id_column(["guide", "series_id"]) == "series_id"
    assert find_id_column(["name", "Series ID", "id"]) == "Series ID"
    with pytest.raises(ValueError, match="no series id column"):
        find_id_column(["code", "name"])


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    pages = [
        (1, "007", ago(days=2), make_series_page("Annual")),
        (2, "007", ago(days=1), make_series_page("Weekly")),
        (3, "RARE", ago(days=1), make_series_page("Annual")),
        (4, "REFUSED", ago(days=2), make_series_page("Daily")),
        (5, "REFUSED", ago(days=1), ACCESS_DENIED_HTML),
    ]
    return Landing(spark, write_tables(tmp_path / "landing", series_pages=pages))


@pytest.fixture
def series_list(tmp_path) -> str:
    path = tmp_path / "list.csv"
    path.write_bytes(
        b'name,Series.ID\r\n"two\r\nlines",007\r\nno id,\r\nrare,RARE\r\nrefused,REFUSED\r\nagain,007\r\n'
    )
    return str(path)


def test_extracts_metadata_for_csv_list(landing, series_list, tmp_path):
    result = extract.extract_metadata(landing, series_list, str(tmp_path / "out"))
    expected = [
        (1, "007", "Weekly", "A title"),
        (4, "REFUSED", "Monthly", ""),
        (5, "007", "Weekly", "A title"),
    ]
    assert (
        result.succeeded
        and collect_sorted_tuples(
            result.rows, "line_no", "series_id", "frequency", "title"
        )
        == expected
    )


def test_skip_applies_before_limit_and_both_count_lines_without_an_id(
    landing, series_list, tmp_path
):
    result = extract.extract_metadata(
        landing,
        series_list,
        str(tmp_path / "out"),
        frequent_only=False,
        skip=1,
        limit=3,
    )
    assert collect_sorted_tuples(result.rows, "line_no", "frequency") == [
        (3, "Annual"),
        (4, "Monthly"),
    ]


def test_empty_extract_fails_and_writes_nothing(landing, series_list, tmp_path):
    assert not extract.extract_metadata(
        landing, series_list, str(tmp_path / "out"), skip=1, limit=2
    ).succeeded
    assert not extract.extract_series(landing, "RARE", str(tmp_path / "out")).succeeded
    assert not (tmp_path / "out").exists()


def test_single_series_extract_is_named_after_series_id(landing, tmp_path):
    assert extract.extract_series(landing, "007", str(tmp_path / "out")).succeeded
    (part_file,) = (tmp_path / "out" / "007_metadata.csv").glob("*.csv")
    assert (
        part_file.read_text().startswith("series_id,title,frequency,")
        and "007,A title,Weekly," in part_file.read_text()
    )


def test_interrupted_extract_resumes_without_rerunning_completed_batches(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(extract, "BATCHES_PER_JOB", 2)
    job_kwargs = dict(
        landing=Landing(spark, tiny_dir),
        series_list=SERIES_CATALOGUE.path_in(tiny_dir),
        output=str(tmp_path),
    )
    with stop_at_call(extract, "_write_batches", 2), pytest.raises(InjectedFailure):
        extract.extract_in_batches(**job_kwargs, batch_size=12)
    completed_files = set(tmp_path.glob("lines-*/*.csv"))
    assert len(completed_files) == 2

    expected = plain_queries.metadata_extract_in_batches(
        read_tables(tiny_dir), batch_size=12
    )
    assert_same_rows(extract.extract_in_batches(**job_kwargs, batch_size=12), expected)
    assert completed_files < set(tmp_path.glob("lines-*/*.csv"))
    second_batch_df = extract.extract_in_batches(
        **job_kwargs, batch_size=12, skip=12, limit=12
    )
    assert_same_rows(second_batch_df, [row for row in expected if row["batch_no"] == 1])
