"""CSV export, read-back and seed loading return exactly the rows they were given."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from matchbook.sources.tables import replace_table
from matchbook import jobs
from matchbook.sources.tables import read_table


def _multiset(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_export_invoices_round_trip(spark, data_root, dataset, scratch_dir):
    data_dir = f"{data_root}/{dataset}"
    original = read_table(spark, data_dir, "invoices")
    back = jobs.export_invoices_csv(spark, data_dir, f"{scratch_dir}/csv")
    assert back.columns == original.columns
    assert back.schema.simpleString() == original.schema.simpleString()
    # Empty strings cannot survive a CSV with NULL as the empty field; they come back NULL.
    blanked = original.na.replace("", None)
    assert _multiset(back.collect()) == _multiset(blanked.collect())
    header = spark.read.text(f"{scratch_dir}/csv").first()[0]
    assert header.split(",") == sorted(original.columns)


def test_load_rate_seed_replaces_table(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    original = read_table(spark, data_dir, "ecb_exchange_rates")
    first = jobs.load_rate_seed(spark, data_dir, f"{scratch_dir}/seed", name="seed_test")
    assert _multiset(first.collect()) == _multiset(original.na.replace("", None).collect())
    again = jobs.load_rate_seed(spark, data_dir, f"{scratch_dir}/seed", name="seed_test")
    assert again.count() == original.count()
    assert spark.table("seed_test").count() == original.count()


def test_a_failed_replacement_keeps_the_old_table(spark, scratch_dir):
    name, path = "kept_after_failure", f"{scratch_dir}/table"
    replace_table(spark.createDataFrame([(1,)], "a int"), name, path)
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("int").alias("a"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, name, path)
    assert [r.a for r in spark.table(name).collect()] == [1]
    assert [r.a for r in replace_table(spark.createDataFrame([(2,)], "a int"), name, path).collect()] == [2]
    wider = replace_table(spark.createDataFrame([(3, "x")], "a int, b string"), name, path)
    assert [tuple(r) for r in wider.collect()] == [(3, "x")]
