"""Tests for pulling pages from a mock CRM API. The URL, credentials and token are fake."""

from __future__ import annotations

import io
import json
from datetime import date, datetime, timedelta
from functools import partial

import pytest
import requests

from starloom.plans.extract import backfill_cutoff
from starloom.plans.pull import pull_pages
from starloom.sources.crm import LISTING_PATHS, LOGIN_PATH, CrmConfig, CrmError
from starloom.sources.landing import read_landing
from starloom.sources.pages import parse_pages

URL = "https://crm.example"
SIZES = {
    "sale_orders": 10**6,
    "customers": 130,
    "products": 100,
    "contacts": 0,
    "stocks": 120,
}
CUTOFF_DAY = date(2026, 6, 1)


def make_response(content: object, status: int = 200) -> requests.Response:
    response = requests.Response()
    response.status_code, response.raw = status, io.BytesIO(
        json.dumps(content).encode()
    )
    return response


def serve(method, url, timeout, json=None, headers=None, params=None, busy_page=None):
    """Mock the CRM API with records modified an hour apart, the first 241 at or after the cutoff."""
    if url == URL + LOGIN_PATH:
        return make_response(
            {"success": json["client_secret"] == "right", "data": "token"}
        )
    assert headers == {"Authorization": "Bearer token", "Clientid": "me"}
    size = next(
        SIZES[name] for name, path in LISTING_PATHS.items() if url == URL + path
    )
    record_ids = range(size)
    if params:
        if params["page"] == busy_page:
            return make_response({"success": False, "error_message": "Busy"})
        record_ids = record_ids[params["page"] * params["pageSize"] :][
            : params["pageSize"]
        ]
    modified_times = {
        record_id: datetime(2026, 6, 11) - timedelta(hours=record_id)
        for record_id in record_ids
    }
    return make_response(
        {
            "data": [
                {"id": n, "modified_date": str(time)}
                for n, time in modified_times.items()
            ]
        }
    )


def test_pagination_stops_at_last_page_or_past_cutoff(spark, tmp_path):
    landing_path = str(tmp_path / "landing")
    session = CrmConfig(URL, send=serve).log_in("me", "right")
    log = pull_pages(spark, session, landing_path, backfill_cutoff(CUTOFF_DAY))
    stop_reasons = dict(
        log.filter("outcome != 'more'").select("entity", "outcome").collect()
    )
    assert stop_reasons == dict.fromkeys(SIZES, "last") | {
        "sale_orders": "watermark",
        "stocks": "snapshot",
    }

    pages = parse_pages(read_landing(spark, landing_path)).selectExpr(
        "*", "size(heads) AS records"
    )
    record_counts = dict(pages.groupBy("entity").sum("records").collect())
    assert record_counts == SIZES | {"sale_orders": 300}
    assert pages.select("page_id").distinct().count() == pages.count()


def test_connection_receives_listing_rows_in_order(spark, tmp_path, configure):
    def connect(rows):
        return lambda *_, **__: make_response({"data": [{}] * next(rows)["size"]})

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    sizes = [104, 101, 103, 102, 7]
    pages = [
        ("customers", listing_id, *page)
        for listing_id in range(8)
        for page in enumerate(sizes)
    ]
    pages_df = spark.createDataFrame(
        pages[::-1], "entity string, listing_id long, n int, size int"
    )
    session = CrmConfig(URL, send=serve).log_in("me", "right")
    cutoff = backfill_cutoff(CUTOFF_DAY)
    log = pull_pages(
        spark, session, str(tmp_path / "landing"), cutoff, pages_df, connect, ["n"]
    )
    assert (
        sorted(log.select("entity", "listing_id", "page_no", "element_count").collect())
        == pages
    )


def test_incomplete_pull_cannot_be_loaded(spark, tmp_path):
    session = CrmConfig(URL, retry_seconds=0, send=partial(serve, busy_page=1)).log_in(
        "me", "right"
    )
    with pytest.raises(CrmError, match="Page 1 of .* failed 3 times"):
        pull_pages(
            spark, session, str(tmp_path / "landing"), backfill_cutoff(CUTOFF_DAY)
        )
    with pytest.raises(ValueError, match="failed"):
        read_landing(spark, str(tmp_path / "landing"))


def test_login_with_invalid_credentials_raises():
    with pytest.raises(CrmError, match="refused"):
        CrmConfig(URL, send=serve).log_in("me", "wrong")


@pytest.mark.parametrize(
    ("outcomes", "succeeds"),
    [
        ([requests.Timeout, 503, 200], True),
        ([429, requests.ConnectionError, 500], False),
        ([401], False),
    ],
)
def test_retries_transient_errors_up_to_three_attempts(outcomes, succeeds):
    remaining = list(outcomes)

    def send(*_, **__):
        outcome = remaining.pop(0)
        if isinstance(outcome, int):
            return make_response({}, outcome)
        raise outcome

    attempts, body = CrmConfig(URL, retry_seconds=0, send=send).request("GET", "/")
    assert (attempts, body) == (len(outcomes), "{}" if succeeds else None)
    assert not remaining


def test_reads_malformed_and_empty_page_files(spark, tmp_path):
    files = {
        "1-products.json": '{"data":\n[{}]}',
        "a/2-products.json": "",
        "a/.4-hidden.json": "",
    }
    for name, body in (files | {"b/c/3-odd%20one.json": "{"}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    pages = parse_pages(read_landing(spark, str(tmp_path))).select(
        "page_id", "entity", "status"
    )
    assert sorted(pages.collect()) == [
        (1, "products", "ok"),
        (2, "products", "unreadable"),
        (3, "odd one", "unreadable"),
    ]
