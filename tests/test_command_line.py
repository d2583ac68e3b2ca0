"""The command line hands the run date to the reports that need one."""

from __future__ import annotations

import datetime as dt

from matchbook import jobs
from matchbook.__main__ import report_options


def test_run_date_reaches_the_reports_that_take_it():
    day = dt.date(2025, 3, 1)
    assert report_options(jobs.overdue_unreconciled_invoices, day) == {"as_of": day}
    assert report_options(jobs.source_freshness, day) == {"now": dt.datetime(2025, 3, 1)}
    assert report_options(jobs.stage_invoices, day) == {}
    assert report_options(jobs.overdue_unreconciled_invoices, None) == {"as_of": dt.date.today()}
