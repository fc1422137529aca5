"""Brute-force reference implementations, in plain Python, of the queries that can't be expressed in SQL."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta
from itertools import groupby

from seriesmill.queries import read_query_sql
from tests.support import plain_pages as page
from tests.support.plain_files import parse_list_records, parse_payload
from tests.support.plain_pages import ROOT_URL, first
from tests.support.tables import HOT_SERIES, NOW, run_sql

METADATA_FIELDS = [
    "title",
    "frequency",
    "units",
    "seasonal_adjustment",
    "last_updated",
    "data_source",
]
DESCRIPTIVE_FIELDS = [name for name in METADATA_FIELDS if name != "last_updated"]


def select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def _deduplicate_fetches(rows: list[dict]) -> list[dict]:
    """Deduplicate fetches by ``fetch_id`` and sort them oldest first."""
    return sorted(
        {row["fetch_id"]: row for row in rows}.values(),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )


def _filter_usable_fetches(rows: list[dict]) -> list[dict]:
    return [
        row for row in _deduplicate_fetches(rows) if page.state(row["html"]) == "usable"
    ]


def _get_latest_fetches(
    rows: list[dict], until: datetime = datetime.max
) -> dict[str, dict]:
    return {
        row["series_id"]: row
        for row in _deduplicate_fetches(rows)
        if row["fetched_at"] <= until
    }


def _get_latest_html(tables, until: datetime = datetime.max) -> dict[str, str]:
    latest = _get_latest_fetches(tables["series_pages"], until)
    return {
        series_id: row["html"]
        for series_id, row in latest.items()
        if page.state(row["html"]) == "usable"
    }


def _is_frequent(frequency: str | None) -> bool:
    return any(
        keyword in (frequency or "").lower()
        for keyword in ("daily", "weekly", "monthly", "quarterly")
    )


# Link extraction and crawling


def _links(tables, extract_links) -> list[dict]:
    return [
        {
            "fetch_id": fetch["fetch_id"],
            "link_no": link_no,
            "page_url": fetch["url"],
            **link,
        }
        for fetch in sorted(
            _filter_usable_fetches(tables["category_pages"]),
            key=lambda row: row["fetch_id"],
        )
        for link_no, link in enumerate(extract_links(fetch["html"], fetch["url"]), 1)
    ]


def _group_by_page(links: list[dict]) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for link in links:
        grouped[link["page_url"]].append(link)
    return grouped


def series_links(tables):
    return _links(tables, page.series_links)


def category_links(tables):
    return _links(tables, page.category_links)


def dangling_links(tables):
    referrers = defaultdict(set)
    for link in category_links(tables):
        referrers[link["url"]].add(link["page_url"])
    rows = []
    for url, pages in referrers.items():
        states = [
            page.state(row["html"])
            for row in _deduplicate_fetches(tables["category_pages"])
            if row["url"] == url
        ]
        reason = (
            "never_landed"
            if not states
            else "blocked" if "blocked" in states else "failed"
        )
        if "usable" not in states:
            referrer_stats = {"referrers": len(pages), "first_referrer": min(pages)}
            rows.append(
                {
                    "url": url,
                    "reason": reason,
                    "attempts": len(states),
                    **referrer_stats,
                }
            )
    return rows


def category_traversal(tables, start_url=ROOT_URL):
    unvisited = {row["url"] for row in _filter_usable_fetches(tables["category_pages"])}
    links = _group_by_page(category_links(tables))
    visits, queue = [], deque([(start_url, 0, None)])
    while queue:
        url, depth, parent = queue.popleft()
        if url in unvisited:
            unvisited.remove(url)
            visits.append(
                {
                    "url": url,
                    "depth": depth,
                    "visit_no": len(visits) + 1,
                    "parent_url": parent,
                }
            )
            queue.extend((link["url"], depth + 1, url) for link in links[url])
    return visits


def _get_crawled_links(tables, start_url=ROOT_URL) -> list[dict]:
    links = _group_by_page(series_links(tables))
    visits = category_traversal(tables, start_url)
    return [
        {**link, "depth": visit["depth"]}
        for visit in visits
        for link in links[visit["url"]]
    ]


def catalogue_crawl(tables, start_url=ROOT_URL):
    first_links = {
        link["series_id"]: link
        for link in reversed(_get_crawled_links(tables, start_url))
    }
    return [
        {
            **select_fields(link, "series_id", "name", "url"),
            "source_category": link["page_url"],
        }
        for link in first_links.values()
    ]


def catalogue_crawl_from_category(tables):
    return catalogue_crawl(tables, f"{ROOT_URL}1")


def crawl_totals(tables):
    return [
        {
            "pages_visited": len(category_traversal(tables)),
            "addresses_found": len(
                {link["url"] for link in _get_crawled_links(tables)}
            ),
            "series_found": len(catalogue_crawl(tables)),
        }
    ]


def crawl_progress(tables):
    depths = [visit["depth"] for visit in category_traversal(tables)]
    links = _get_crawled_links(tables)
    return [
        {
            "depth": depth,
            "pages": depths.count(depth),
            "pages_so_far": sum(page_depth <= depth for page_depth in depths),
            "pages_left": sum(page_depth > depth for page_depth in depths),
            "links": sum(link["depth"] == depth for link in links),
            "urls_so_far": len(
                {link["url"] for link in links if link["depth"] <= depth}
            ),
            "series_so_far": len(
                {link["series_id"] for link in links if link["depth"] <= depth}
            ),
        }
        for depth in set(depths)
    ]


def pagination_roots(tables):
    next_page_edges = {
        (link["page_url"], link["url"])
        for link in category_links(tables)
        if link["kind"] == "next"
    }
    parents = {
        visit["url"]: visit["parent_url"] for visit in category_traversal(tables)
    }
    series_counts = Counter(row["source_category"] for row in catalogue_crawl(tables))
    rows = []
    for url in parents:
        root, page_no = url, 1
        while (parents[root], root) in next_page_edges:
            root, page_no = parents[root], page_no + 1
        rows.append(
            {
                "url": url,
                "root_category": root,
                "page_no": page_no,
                "series_found": series_counts[url],
            }
        )
    return rows


def category_rollup(tables):
    links = _group_by_page(series_links(tables))
    stored_ids = {row["series_id"] for row in tables["series_metadata"]}
    page_counts = Counter()
    subtree_ids = defaultdict(set)
    rows = []
    for visit in reversed(category_traversal(tables)):
        url = visit["url"]
        direct_ids = {link["series_id"] for link in links[url]} - {""}
        page_counts[url] += 1
        subtree_ids[url] |= direct_ids
        counts = dict(
            own_series=len(direct_ids),
            total_series=len(subtree_ids[url]),
            stored_series=len(subtree_ids[url] & stored_ids),
        )
        rows.append(
            {"url": url, "depth": visit["depth"], "pages": page_counts[url], **counts}
        )
        page_counts[visit["parent_url"]] += page_counts[url]
        subtree_ids[visit["parent_url"]] |= subtree_ids[url]
    return rows


def unreachable_pages(tables):
    unreachable = {
        row["url"] for row in _filter_usable_fetches(tables["category_pages"])
    } - {v["url"] for v in category_traversal(tables)}
    components = {url: {url} for url in unreachable}
    for link in category_links(tables):
        if {link["page_url"], link["url"]} <= unreachable:
            merged = components[link["page_url"]] | components[link["url"]]
            components.update(dict.fromkeys(merged, merged))
    links = _group_by_page(series_links(tables))
    crawled_ids = {row["series_id"] for row in catalogue_crawl(tables)} | {""}
    missing_counts = {
        url: len({link["series_id"] for link in links[url]} - crawled_ids)
        for url in unreachable
    }
    return [
        {
            "url": url,
            "island": min(pages),
            "island_size": len(pages),
            "lost_series": missing_counts[url],
        }
        for url, pages in components.items()
    ]


def catalogue_changes(tables):
    lines = sorted(tables["series_catalogue"], key=lambda line: -line["line_no"])
    old, new = (
        {row["series_id"]: row["name"] for row in snapshot}
        for snapshot in (lines, catalogue_crawl(tables))
    )
    rows = []
    for series_id in (old.keys() | new.keys()) - {None, ""}:
        change = (
            "added"
            if series_id not in old
            else "removed" if series_id not in new else "renamed"
        )
        if change != "renamed" or (old[series_id] or "") != new[series_id]:
            rows.append(
                dict(
                    series_id=series_id,
                    change=change,
                    old_name=old.get(series_id),
                    new_name=new.get(series_id),
                )
            )
    return rows


def stream_catalogue_discovery(tables):
    known_ids = {line["series_id"] for line in tables["series_catalogue"]} | {""}
    rows = []
    for fetch in _filter_usable_fetches(tables["category_pages"]):
        for link in page.series_links(fetch["html"], fetch["url"]):
            if link["series_id"] not in known_ids:
                known_ids.add(link["series_id"])
                rows.append(
                    {
                        **link,
                        "source_category": fetch["url"],
                        "discovered_at": fetch["fetched_at"],
                    }
                )
    return rows


# Catalogue snapshot files


def catalogue_files_read(tables):
    sorted_files = sorted(
        tables["catalogue_files"], key=lambda file: (file["saved_at"], file["file_id"])
    )
    return [
        {"file_id": file["file_id"], **record}
        for file in sorted_files
        for record in parse_list_records(file["content"])
    ]


def catalogue_snapshot_merge(tables):
    saved_at = {file["file_id"]: file["saved_at"] for file in tables["catalogue_files"]}
    by_series = defaultdict(list)
    for record in catalogue_files_read(tables):
        by_series[record["series_id"]].append(record)
    return [
        {
            **select_fields(records[0], "series_id", "name", "url", "source_category"),
            "first_file_id": records[0]["file_id"],
            "files": len({record["file_id"] for record in records}),
            "last_saved_at": saved_at[records[-1]["file_id"]],
        }
        for records in by_series.values()
    ]


# Series pages


def _extract_per_page(tables, extract_fields) -> list[dict]:
    return [
        {**select_fields(row, "fetch_id", "series_id"), **extract_fields(row["html"])}
        for row in _filter_usable_fetches(tables["series_pages"])
    ]


def page_frequency(tables):
    return _extract_per_page(tables, page.frequency)


def page_units(tables):
    return _extract_per_page(tables, page.units)


def page_descriptors(tables):
    return _extract_per_page(tables, page.descriptors)


def page_labels(tables):
    return _extract_per_page(tables, page.labels)


def upstream_stamps(tables):
    fetches = _filter_usable_fetches(tables["series_pages"])
    return [
        {
            **select_fields(row, "fetch_id", "series_id", "fetched_at"),
            "stamp": page.stamp(row["html"]),
        }
        for row in fetches
    ]


def page_layout_audit(tables):
    fetches_by_layout = defaultdict(list)
    for fetch in _filter_usable_fetches(tables["series_pages"]):
        fetches_by_layout[page.layout(fetch["html"])].append(fetch)
    return [
        {
            "layout": layout,
            "fetches": len(fetches),
            "series": len({fetch["series_id"] for fetch in fetches}),
            "default_frequency": sum(
                page.frequency(fetch["html"])["tier"] == "default" for fetch in fetches
            ),
            "no_stamp": sum(page.stamp(fetch["html"]) is None for fetch in fetches),
            "first_seen": fetches[0]["fetched_at"],
            "last_seen": fetches[-1]["fetched_at"],
            "example_fetch_id": fetches[-1]["fetch_id"],
        }
        for layout, fetches in fetches_by_layout.items()
    ]


def landing_archive(tables):
    rows = []
    for kind, column in (("page", "html"), ("payload", "payload")):
        next_fetched_at = {}
        for fetch in reversed(_deduplicate_fetches(tables[f"series_{kind}s"])):
            content = None if fetch[column] is None else fetch[column].encode()
            rows.append(
                {
                    "kind": kind,
                    **select_fields(fetch, "fetch_id", "series_id", "fetched_at"),
                    "day": fetch["fetched_at"].date(),
                    "superseded_at": next_fetched_at.get(fetch["series_id"]),
                    "bytes": None if content is None else len(content),
                    "checksum": (
                        None if content is None else hashlib.sha256(content).hexdigest()
                    ),
                }
            )
            next_fetched_at[fetch["series_id"]] = fetch["fetched_at"]
    return rows


def _build_metadata_record(series_id: str, pages: dict[str, str]) -> dict:
    fields = {
        **dict.fromkeys(METADATA_FIELDS, ""),
        "frequency": "Monthly",
        "series_id": series_id,
        "source": "PORTAL",
    }
    if series_id in pages:
        fields |= (
            page.descriptors(pages[series_id])
            | page.frequency(pages[series_id])
            | page.units(pages[series_id])
        )
    return select_fields(
        fields, "series_id", *METADATA_FIELDS[:-1], "source", "data_source"
    )


def metadata_extract_in_batches(tables, batch_size=10000):
    pages = _get_latest_html(tables)
    lines = sorted(tables["series_catalogue"], key=lambda line: line["line_no"])
    return [
        {
            "position": index + 1,
            "batch_no": index // batch_size,
            "line_no": line["line_no"],
        }
        | _build_metadata_record(line["series_id"], pages)
        for index, line in enumerate(lines)
        if line["series_id"]
    ]


def metadata_extract(tables):
    return [
        dict(list(row.items())[2:])
        for row in metadata_extract_in_batches(tables)
        if _is_frequent(row["frequency"])
    ]


def single_series_metadata(tables):
    return [
        row
        for row in [_build_metadata_record(HOT_SERIES, _get_latest_html(tables))]
        if _is_frequent(row["frequency"])
    ]


def metadata_drift(tables):
    pages = _get_latest_html(tables)
    return [
        {
            "series_id": row["series_id"],
            "field": name,
            "stored_value": row[name],
            "page_value": page_value,
        }
        for row in tables["series_metadata"]
        if row["series_id"] in pages
        for name, page_value in select_fields(
            page.labels(pages[row["series_id"]]), *DESCRIPTIVE_FIELDS
        ).items()
        if page_value and page_value != row[name]
    ]


def metadata_history(tables):
    rows = []
    sorted_fetches = sorted(
        _filter_usable_fetches(tables["series_pages"]),
        key=lambda fetch: fetch["series_id"],
    )
    for series_id, fetches in groupby(sorted_fetches, lambda fetch: fetch["series_id"]):
        versions = groupby(
            fetches,
            lambda fetch: select_fields(
                page.labels(fetch["html"]), *DESCRIPTIVE_FIELDS
            ),
        )
        for version_no, (fields, version_fetches) in enumerate(versions, 1):
            fetch_times = [fetch["fetched_at"] for fetch in version_fetches]
            if version_no > 1:
                rows[-1]["valid_to"] = fetch_times[0]
            validity = {
                "valid_from": fetch_times[0],
                "valid_to": None,
                "fetches": len(fetch_times),
            }
            rows.append(
                {"series_id": series_id, "version_no": version_no, **fields, **validity}
            )
    return rows


def stream_change_detection(tables):
    stored_stamps = {
        row["series_id"]: row["last_updated"] for row in tables["series_metadata"]
    }
    fetch_times_by_change = defaultdict(list)
    for row in upstream_stamps(tables):
        if row["stamp"] and row["stamp"] != stored_stamps.get(row["series_id"]):
            fetch_times_by_change[row["series_id"], row["stamp"]].append(
                row["fetched_at"]
            )
    return [
        {
            "series_id": series_id,
            "stamp": stamp,
            "reason": (
                "new"
                if series_id not in stored_stamps
                else "changed" if stored_stamps[series_id] else "undetermined"
            ),
            "first_seen": min(fetch_times),
            "last_seen": max(fetch_times),
        }
        for (series_id, stamp), fetch_times in fetch_times_by_change.items()
    ]


# Downloads


def _parsed(tables, result_index: int) -> list[dict]:
    return [
        {
            "fetch_id": fetch["fetch_id"],
            "line_no": line["line_no"],
            "series_id": fetch["series_id"],
            **line,
        }
        for fetch in _deduplicate_fetches(tables["series_payloads"])
        for line in parse_payload(fetch["payload"])[result_index]
    ]


def payload_observations(tables):
    return _parsed(tables, 0)


def payload_rejects(tables):
    return _parsed(tables, 1)


def _parse_accepted_observations(fetch: dict | None) -> list[dict] | None:
    observations, rejects = parse_payload(fetch and fetch["payload"])
    return (
        None
        if rejects and rejects[0]["line_no"] == 0
        else [select_fields(row, "date", "value") for row in observations]
    )


def series_downloads(tables, until=datetime.max):
    pages = _get_latest_html(tables, until)
    payloads = _get_latest_fetches(tables["series_payloads"], until)
    rows = []
    for series_id in (
        _get_latest_fetches(tables["series_pages"], until).keys() | payloads.keys()
    ):
        labels = page.labels(pages.get(series_id, ""))
        observations = _parse_accepted_observations(payloads.get(series_id))
        is_infrequent = not _is_frequent(labels["frequency"])
        checks = {
            "no_page": series_id not in pages,
            "infrequent": is_infrequent,
            "no_data": observations is None,
        }
        status = first((status for status, applies in checks.items() if applies), "ok")
        fields = (
            {**labels, "points": len(observations), "data": observations}
            if status == "ok"
            else {}
        )
        rows.append(
            {
                "series_id": series_id,
                "status": status,
                **select_fields(fields, *METADATA_FIELDS, "points", "data"),
            }
        )
    return rows


def observation_changes(tables):
    stored_values = ReferenceStore(tables).values
    rows = []
    for series_id, fetch in _get_latest_fetches(tables["series_payloads"]).items():
        if (observations := _parse_accepted_observations(fetch)) is None:
            continue
        old = stored_values[series_id]
        new = {point["date"]: point["value"] for point in observations}
        for day in old.keys() | new.keys():
            change = (
                "added"
                if day not in old
                else "withdrawn" if day not in new else "revised"
            )
            if change != "revised" or old[day] != new[day]:
                values = {"old_value": old.get(day), "new_value": new.get(day)}
                rows.append(
                    {"series_id": series_id, "date": day, "change": change, **values}
                )
    return rows


def stream_payload_upsert(tables):
    store = ReferenceStore(tables)
    for row in payload_observations(tables):
        store.values[row["series_id"]][row["date"]] = row["value"]
    return store.value_rows()


# Reference store and pipeline jobs


def _parse_check_time(text: str | None) -> datetime | None:
    try:
        iso_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?", text or "", re.ASCII
        )
        return iso_match and datetime.fromisoformat(text)
    except ValueError:
        return None


def _lookup_by_frequency(row: dict | None, *values: int) -> int | None:
    frequency_values = zip(
        ["daily", "biweekly", "weekly", "monthly", "quarterly"], values
    )
    return first(
        value
        for keyword, value in frequency_values
        if row and keyword in (row["frequency"] or "").lower()
    )


def _decide_refresh(row: dict | None, html: str | None, as_of: datetime) -> dict:
    interval_days = _lookup_by_frequency(row, 1, 2, 1, 2, 7) or 1
    if row is None:
        reason = "new"
    elif not (last_checked := _parse_check_time(row["last_checked"])):
        reason = "bad_last_checked"
    elif (as_of - last_checked).days < interval_days:
        reason = "recent"
    elif html is None:
        reason = "page_unavailable"
    elif not page.stamp(html) or not row["last_updated"]:
        reason = "undetermined"
    else:
        reason = "unchanged" if page.stamp(html) == row["last_updated"] else "changed"
    return {
        "interval_days": interval_days,
        "reason": reason,
        "needs_update": reason not in ("recent", "unchanged"),
    }


class ReferenceStore:
    """In-memory, dict-backed model of the store that updates one series at a time."""

    def __init__(self, tables):
        self.tables = tables
        self.metadata = {
            row["series_id"]: dict(row) for row in tables["series_metadata"]
        }
        self.log = list(tables["update_log"])
        self.values = defaultdict(dict)
        for row in tables["series_values"]:
            self.values[row["series_id"]][row["date"]] = row["value"]

    def value_rows(self):
        return [
            dict(series_id=s, date=day, value=v)
            for s, points in self.values.items()
            for day, v in points.items()
        ]

    def query(self, name):
        store_tables = dict(
            series_metadata=self.metadata.values(),
            series_values=self.value_rows(),
            update_log=self.log,
        )
        return run_sql(read_query_sql(name), store_tables)

    def downloads(self, until=datetime.max):
        by_series = {
            row["series_id"]: row for row in series_downloads(self.tables, until)
        }
        return defaultdict(lambda: {"status": "no_page", "points": None}, by_series)

    def write_log(self, as_of, series_id, action, status, message=None):
        self.log.append(
            dict(
                timestamp=as_of,
                series_id=series_id,
                action=action,
                status=status,
                message=message,
            )
        )

    def store(self, download, as_of):
        series_id = download["series_id"]
        row = {**download, "last_checked": as_of.isoformat(), "source": "PORTAL"}
        self.metadata[series_id] = select_fields(
            row,
            "series_id",
            *METADATA_FIELDS[:-1],
            "last_checked",
            "source",
            "data_source",
            "notes",
        )
        self.values[series_id].update(
            (point["date"], point["value"]) for point in download["data"]
        )
        self.write_log(
            as_of, series_id, "UPDATE", "SUCCESS", f"Stored {download['points']} points"
        )

    def refresh(self, as_of=NOW, limit=None, until=datetime.max):
        pages = _get_latest_html(self.tables, until)
        downloads = self.downloads(until)
        rows = []
        queue = sorted(
            (
                _lookup_by_frequency(row, 1, 3, 2, 4, 5),
                _parse_check_time(row["last_checked"]) or datetime.min,
                series_id,
            )
            for series_id, row in self.metadata.items()
            if _is_frequent(row["frequency"])
        )
        for rank, (priority, _, series_id) in enumerate(queue[:limit], 1):
            decision = _decide_refresh(
                self.metadata[series_id], pages.get(series_id), as_of
            )
            download = (
                downloads[series_id]
                if decision["needs_update"]
                else {"status": None, "points": None}
            )
            outcome = {"ok": "updated", "no_page": "failed", "no_data": "failed"}.get(
                download["status"], "skipped"
            )
            if outcome == "updated":
                self.store(download, as_of)
            elif outcome == "failed":
                message = (
                    "No data obtained"
                    if download["status"] == "no_data"
                    else "No usable page landed"
                )
                self.write_log(as_of, series_id, "UPDATE", "ERROR", message)
            elif decision["reason"] == "unchanged":
                self.metadata[series_id]["last_checked"] = as_of.isoformat()
            result = {
                "reason": decision["reason"],
                "outcome": outcome,
                "points": download["points"],
            }
            rows.append(
                {"rank": rank, "series_id": series_id, "priority": priority, **result}
            )
        counts = Counter(row["outcome"] for row in rows)
        summary = "updated={updated} skipped={skipped} failed={failed}".format_map(
            counts
        )
        self.write_log(as_of, "SYSTEM", "DAILY_UPDATE", "SUCCESS", summary)
        return rows

    def retry(self):
        downloads, rows = self.downloads(), []
        for series_id in [
            row["series_id"]
            for row in self.query("retry_candidates")
            if row["eligible"]
        ]:
            status, message = "ERROR", "No data obtained"
            if downloads[series_id]["status"] == "ok":
                status = "SUCCESS"
                message = f"Stored {downloads[series_id]['points']} points on retry"
                self.store(downloads[series_id], NOW)
            self.write_log(NOW, series_id, "RETRY", status, message)
            rows.append(
                {
                    "series_id": series_id,
                    "status": status,
                    "points": downloads[series_id]["points"],
                }
            )
        return rows


def refresh_plan(tables):
    pages = _get_latest_html(tables)
    metadata = ReferenceStore(tables).metadata
    known_ids = metadata.keys() | {
        line["series_id"] for line in tables["series_catalogue"] if line["series_id"]
    }
    return [
        {
            "series_id": series_id,
            **_decide_refresh(metadata.get(series_id), pages.get(series_id), NOW),
        }
        for series_id in known_ids
    ]


def daily_refresh(tables):
    return [
        select_fields(row, "series_id", "reason", "outcome", "points")
        for row in ReferenceStore(tables).refresh()
    ]


def daily_refresh_values(tables):
    store = ReferenceStore(tables)
    store.refresh()
    return store.value_rows()


def daily_refresh_metadata(tables):
    store = ReferenceStore(tables)
    store.refresh()
    return list(store.metadata.values())


def limited_refresh_run(tables):
    return ReferenceStore(tables).refresh(limit=100)


def refresh_catch_up(tables):
    store = ReferenceStore(tables)
    return [
        {
            "run_date": as_of.date(),
            **select_fields(row, "series_id", "reason", "outcome", "points"),
        }
        for as_of in [NOW - timedelta(days=days_ago) for days_ago in range(6, -1, -1)]
        for row in store.refresh(as_of, until=as_of)
    ]


def retry_failed_series(tables):
    return ReferenceStore(tables).retry()


def refresh_log_entries(tables):
    store = ReferenceStore(tables)
    store.refresh()
    store.retry()
    return store.log[len(tables["update_log"]) :]


def store_replica_sync(tables):
    before = ReferenceStore(tables)
    after = ReferenceStore(tables)
    after.refresh()
    log_counts = Counter(row["series_id"] for row in after.log[len(before.log) :])
    rows = []
    for series_id in {*after.metadata, *log_counts}:
        old, new = before.values[series_id], after.values[series_id]
        sync_stats = {
            "metadata_sent": before.metadata.get(series_id)
            != after.metadata.get(series_id),
            "values_added": len(new) - len(old),
            "values_revised": sum(
                old[day] != new[day] and old[day] is not new[day] for day in old
            ),
            "log_rows": log_counts[series_id],
        }
        if any(sync_stats.values()):
            rows.append(
                {"series_id": series_id, **sync_stats, "values_count": len(new)}
            )
    return rows


def initial_load(tables):
    downloads = ReferenceStore(tables).downloads()
    rows = []
    for series_id in [
        row["series_id"] for row in catalogue_crawl(tables) if row["series_id"]
    ]:
        dates = {point["date"] for point in downloads[series_id].get("data") or []}
        coverage = dict(
            values_count=len(dates),
            first_date=min(dates, default=None),
            last_date=max(dates, default=None),
        )
        rows.append(
            {
                "series_id": series_id,
                **select_fields(downloads[series_id], "status", "frequency"),
                **coverage,
            }
        )
    return rows


def onboard_new_series(tables):
    downloads = ReferenceStore(tables).downloads()
    rows = []
    catalogue_ids = {
        row["series_id"] for row in tables["series_catalogue"] if row["series_id"]
    }
    for series_id in catalogue_ids - {
        row["series_id"] for row in tables["series_metadata"]
    }:
        dates = {
            row["date"]
            for row in tables["series_values"]
            if row["series_id"] == series_id
        }
        dates |= {point["date"] for point in downloads[series_id].get("data") or []}
        outcome = {"ok": "added", "infrequent": "skipped"}.get(
            downloads[series_id]["status"], "failed"
        )
        coverage = dict(values_count=len(dates), last_date=max(dates, default=None))
        rows.append(
            {
                "series_id": series_id,
                "outcome": outcome,
                **select_fields(downloads[series_id], "frequency"),
                **coverage,
            }
        )
    return rows


def monitoring_full_run(tables):
    store = ReferenceStore(tables)
    store.retry()
    (alert,) = store.query("error_alert")
    alert_row = dict(
        section="alert",
        rank=1,
        item="errors_1d",
        value=float(alert["error_count"]),
        level="error",
    )
    return store.query("daily_report") + [alert_row] * alert["alert"]


def nightly_cycle(tables):
    store = ReferenceStore(tables)
    outcomes = Counter(row["outcome"] for row in store.refresh())
    retries = Counter(row["status"] for row in store.retry())
    (alert,) = store.query("error_alert")
    return [
        {
            "total": outcomes.total(),
            **{
                outcome: outcomes[outcome]
                for outcome in ("updated", "skipped", "failed")
            },
            "retried": retries.total(),
            "retry_success": retries["SUCCESS"],
            "retry_failed": retries["ERROR"],
            "series_count": len(store.metadata),
            "values_count": len(store.value_rows()),
            "log_count": len(store.log),
            "errors_1d": alert["error_count"],
            "alert": alert["alert"],
        }
    ]
