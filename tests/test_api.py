"""The parallel paged reader, served from files written by the test (no server)."""

from __future__ import annotations

import json
import os

import pytest

from matchbook.sources import api
from matchbook.sources.api import IncompleteListing, read_paged_api
from matchbook.sources.pages import ingest_invoice_pages


class FileApi:
    """Serves page bodies from ``folder/<page>.json``; a missing file is an empty page."""

    def __init__(self, folder: str, fail: tuple[int, ...] = ()):
        self.folder = folder
        self.fail = fail

    def __call__(self, url: str, page_param: str, page: int):
        if page in self.fail:
            return 503, "upstream timeout"
        path = os.path.join(self.folder, f"{page}.json")
        if not os.path.exists(path):
            return 200, "[]"
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()


def _write_pages(folder, pages):
    os.makedirs(folder, exist_ok=True)
    for page, body in pages.items():
        with open(os.path.join(folder, f"{page}.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(body))


def _invoices(page, n):
    # Made-up invoice records.
    return [{"invoice_id": f"inv_{page}_{i}", "totalAmount": 10.5 + i} for i in range(n)]


def test_reads_up_to_stated_total(spark, scratch_dir):
    _write_pages(f"{scratch_dir}/api", {p: {"total_pages": 5, "data": _invoices(p, 3)}
                                       for p in range(1, 8)})
    fetched = read_paged_api(spark, "https://api.example.test", "/invoices",
                             f"{scratch_dir}/out", fetch=FileApi(f"{scratch_dir}/api"))
    assert sorted(r.page for r in fetched.collect()) == [1, 2, 3, 4, 5]
    assert ingest_invoice_pages(fetched.withColumn("fetch_id", fetched.page)
                                .withColumn("run_id", fetched.page * 0)).count() == 15


def test_reads_until_first_empty_page_without_total(spark, scratch_dir):
    _write_pages(f"{scratch_dir}/api", {p: _invoices(p, 2) for p in range(1, 100)})
    fetched = read_paged_api(spark, "https://api.example.test", "/invoices",
                             f"{scratch_dir}/out", fetch=FileApi(f"{scratch_dir}/api"),
                             window=8)
    pages = fetched.withColumn("fetch_id", fetched.page).withColumn("run_id", fetched.page * 0)
    assert ingest_invoice_pages(pages).count() == 99 * 2
    assert max(r.page for r in fetched.collect()) >= 100


class FlakyApi(FileApi):
    """Fails the first time a page is asked for; a marker file remembers that."""

    def __call__(self, url: str, page_param: str, page: int):
        marker = os.path.join(self.folder, f"asked-{page}")
        if not os.path.exists(marker):
            open(marker, "w").close()
            return 503, "upstream timeout"
        return super().__call__(url, page_param, page)


def test_pages_that_fail_once_are_fetched_again(spark, scratch_dir):
    _write_pages(f"{scratch_dir}/api", {p: _invoices(p, 1) for p in range(1, 41)})
    fetched = read_paged_api(spark, "https://api.example.test", "/invoices", f"{scratch_dir}/out",
                             fetch=FlakyApi(f"{scratch_dir}/api"), window=8, pause=0)
    assert {r.page for r in fetched.where("body != '[]'").collect()} == set(range(1, 41))
    assert fetched.where("http_status != 200").isEmpty()


@pytest.mark.parametrize("total", [{"total_pages": 6}, {}])
def test_a_page_that_keeps_failing_is_reported(spark, scratch_dir, total):
    _write_pages(f"{scratch_dir}/api", {p: total | {"data": _invoices(p, 1)} for p in range(1, 7)})
    read = lambda out, **more: read_paged_api(
        spark, "https://api.example.test", "/invoices", f"{scratch_dir}/{out}",
        fetch=FileApi(f"{scratch_dir}/api", fail=(4,)), attempts=2, pause=0, window=3, **more)
    with pytest.raises(IncompleteListing, match="4"):
        read("out")
    fetched = read("kept", keep_incomplete=True)
    assert [r.page for r in fetched.where("http_status = 503").collect()] == [4]
    pages = fetched.withColumn("fetch_id", fetched.page).withColumn("run_id", fetched.page * 0)
    assert sorted(r.page for r in ingest_invoice_pages(pages).collect()) == [1, 2, 3]


def test_long_listings_do_not_make_ever_more_tasks(spark):
    pages = api._fetch_pages(spark, "u", "page", 1, 5000, lambda *_: (200, "[]"), 4, 1, 0.0)
    assert pages.rdd.getNumPartitions() <= api.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert pages.select("page").distinct().count() == 5000
