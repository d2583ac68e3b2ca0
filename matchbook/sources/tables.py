"""Stored tables: read a source, replace a table, publish a view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the source tables; columns are matched by name.
SOURCE_SCHEMAS = {
    "invoices": "invoice_id string, company_id string, company_name string, "
                "counter_party string, currency string, invoice_number string, "
                "totalAmount double, created_at timestamp_ntz, invoice_date date, "
                "invoice_due_date date",
    "invoice_transaction_matches": "invoice_id string, transaction_id string, "
                                   "expert_email string, expert_opinion string, "
                                   "expert_type string, created_at timestamp_ntz",
    "ecb_exchange_rates": "id string, to_currency string, from_currency string, "
                          "exchange_rate double, provider string, valid_from date",
    "invoice_api_pages": "fetch_id bigint, endpoint string, run_id bigint, page bigint, "
                         "fetched_at timestamp_ntz, http_status int, body string",
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    Source tables are read with their declared schema, so planning does not
    open file footers to infer it and a drifted file fails loudly.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def replace_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the stored table ``name`` in full and return it as read back.

    Each replacement is written in full to a new folder ``<path>/v-<id>``; only then is
    the catalog entry (an external table) pointed at it.  A write that fails leaves the
    old table as it was, and no earlier files are deleted.  Re-running with the same
    input gives the same table.
    """
    spark = df.sparkSession
    location = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.format(fmt).save(location)
    kinds = lambda frame: [(f.name, f.dataType) for f in frame.schema]
    if spark.catalog.tableExists(name) and kinds(spark.table(name)) == kinds(df):
        place = location.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    else:  # new, or with other columns: the entry is made anew, over files that are complete
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source=fmt)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view without storing it; staging views use a ``stg_`` prefix."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
