"""Read a numbered-page HTTP API in parallel with Spark tasks.

The first page is fetched once to learn the page total.  The remaining pages
are spread over tasks with ``spark.range(...).mapInPandas``, so executors
fetch them concurrently; when the API states no total, pages are fetched in
growing windows until a window holds an empty page.  A failed page is fetched
again after a growing pause.  If it keeps failing, the listing is incomplete, and
the reader says so instead of ending there.

The fetched bodies are written to a folder and read back, so later actions
never fetch again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.sources.pages import body_shape

# Ship this module's functions to executors by value, so fetching works even
# where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = ("endpoint string, page bigint, fetched_at timestamp_ntz, http_status int, "
               "body string")

TASKS_PER_CORE = 4

# fetch(url, page_param, page) -> (http status, body text or None)
Fetch = Callable[[str, str, int], tuple[int, str | None]]


def http_fetch(url: str, page_param: str, page: int, timeout: float = 30.0) -> tuple[int, str | None]:
    """GET ``url`` with the page number as a query parameter."""
    sep = "&" if "?" in url else "?"
    target = f"{url}{sep}{urllib.parse.urlencode({page_param: page})}"
    try:
        with urllib.request.urlopen(target, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError) as err:
        return 599, str(err)


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stated_total(body: str | None, total_key: str) -> int | None:
    try:
        value = json.loads(body) if body else None
    except ValueError:
        return None
    total = value.get(total_key) if isinstance(value, dict) else None
    return total if isinstance(total, int) and not isinstance(total, bool) else None


class IncompleteListing(RuntimeError):
    """Some pages of a listing could not be fetched."""


def _retried(fetch: Fetch, url: str, page_param: str, page: int, attempts: int,
             pause: float) -> tuple[int, str | None]:
    """Fetch a page up to ``attempts`` times; each pause is twice the one before."""
    status, body = fetch(url, page_param, page)
    for again in range(1, attempts):
        if status == 200:
            break
        time.sleep(pause * 2 ** (again - 1))
        status, body = fetch(url, page_param, page)
    return status, body


def _fetch_pages(spark: SparkSession, url: str, page_param: str, first: int, last: int,
                 fetch: Fetch, pages_per_task: int, attempts: int, pause: float) -> DataFrame:
    """Fetch pages ``first..last`` (inclusive) on executors.

    A task fetches more than ``pages_per_task`` pages if there would be far more tasks than
    cores; each task costs a start and a file.
    """
    n = last - first + 1
    slices = max(1, min(-(-n // pages_per_task), TASKS_PER_CORE * spark.sparkContext.defaultParallelism))

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = batch["id"].tolist()
            for start in range(0, len(pages), pages_per_task):  # few bodies are held at once
                rows = []
                for page in pages[start:start + pages_per_task]:
                    status, body = _retried(fetch, url, page_param, int(page), attempts, pause)
                    rows.append((url, int(page), _now_utc(), int(status), body))
                yield pd.DataFrame(rows, columns=["endpoint", "page", "fetched_at", "http_status",
                                                  "body"])

    return spark.range(first, last + 1, numPartitions=slices).mapInPandas(fetch_batches,
                                                                         PAGE_SCHEMA)


def read_paged_api(spark: SparkSession, base_url: str, path: str, out_dir: str,
                   page_param: str = "page", start_page: int = 1,
                   total_path: str = "total_pages", fetch: Fetch | None = None,
                   window: int = 64, pages_per_task: int = 4, attempts: int = 5,
                   pause: float = 0.5, keep_incomplete: bool = False) -> DataFrame:
    """Fetch every page of ``base_url + path`` into the new folder ``out_dir``.

    Returns the fetch rows read back from ``out_dir``.
    Rows: (endpoint, page, fetched_at, http_status, body).  ``fetch`` must be
    picklable, since executors call it; it defaults to a plain HTTP GET.

    A listing ends at its stated total or at its first empty page.  If a page before
    the end fails ``attempts`` times, :class:`IncompleteListing` is raised; with
    ``keep_incomplete`` the rows are returned, the failed ones with their HTTP status.
    """
    fetch = fetch or http_fetch
    url = base_url.rstrip("/") + "/" + path.lstrip("/")
    status, body = _retried(fetch, url, page_param, start_page, attempts, pause)
    first = spark.createDataFrame(
        [(url, start_page, _now_utc(), status, body)], PAGE_SCHEMA)
    first.write.mode("errorifexists").parquet(out_dir)
    total = _stated_total(body, total_path) if status == 200 else None
    fetched = lambda: spark.read.schema(PAGE_SCHEMA).parquet(out_dir)
    empty = (F.col("http_status") == 200) & (body_shape("body")["n_records"] == 0)
    lo, end = start_page + 1, total
    while total is None or lo <= total:
        hi = lo + window - 1 if total is None else total
        _fetch_pages(spark, url, page_param, lo, hi, fetch, pages_per_task, attempts, pause) \
            .write.mode("append").parquet(out_dir)
        if total is not None:
            break
        end = fetched().where(empty).agg(F.min("page")).first()[0]
        answered = fetched().where((F.col("page") >= lo) & (F.col("http_status") == 200))
        if end is not None or answered.isEmpty():
            break
        lo, window = hi + 1, window * 2
    failed = fetched().where(F.col("http_status") != 200)
    failed = failed if end is None else failed.where(F.col("page") <= end)
    if not keep_incomplete and (missing := failed.orderBy("page").limit(10).collect()):
        raise IncompleteListing(f"{url}: no answer for pages {[r.page for r in missing]}")
    return fetched()
