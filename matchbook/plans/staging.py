"""Staging: fix names and declared types of the three raw sources.

Staging never filters, deduplicates or cleans values; it only selects, renames
and casts by name, so later steps do not depend on how a file was inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.columns import surrogate_key

INVOICE_COLUMNS = [
    ("invoice_id", "invoice_id", "string"),
    ("company_id", "company_id", "string"),
    ("company_name", "company_name", "string"),
    ("counter_party", "counter_party", "string"),
    ("currency", "currency", "string"),
    ("invoice_number", "invoice_number", "string"),
    ("totalAmount", "invoice_total_amount", "double"),
    ("created_at", "created_at", "timestamp_ntz"),
    ("invoice_date", "invoice_date", "date"),
    ("invoice_due_date", "invoice_due_date", "date"),
]

MATCH_COLUMNS = [
    ("invoice_id", "string"),
    ("transaction_id", "string"),
    ("expert_email", "string"),
    ("expert_opinion", "string"),
    ("expert_type", "string"),
    ("created_at", "timestamp_ntz"),
]

RATE_COLUMNS = [
    ("id", "exchange_rate_id", "string"),
    ("to_currency", "to_currency", "string"),
    ("from_currency", "from_currency", "string"),
    ("exchange_rate", "exchange_rate", "double"),
    ("provider", "exchange_rate_provider", "string"),
    ("valid_from", "valid_from", "date"),
]

# Raw invoice columns with their declared types, in source order.
RAW_INVOICE_TYPES = [(raw, dtype) for raw, _, dtype in INVOICE_COLUMNS]
RAW_RATE_TYPES = [(raw, dtype) for raw, _, dtype in RATE_COLUMNS]


def cast_by_name(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name, cast to their declared types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Ten invoice columns with declared types; ``totalAmount`` becomes ``invoice_total_amount``."""
    return raw.select(*[F.col(src).cast(dtype).alias(dst) for src, dst, dtype in INVOICE_COLUMNS])


def stage_matches(raw: DataFrame) -> DataFrame:
    """Six match columns plus ``pk``, a hash of (invoice_id, transaction_id, created_at)."""
    typed = cast_by_name(raw, MATCH_COLUMNS)
    return typed.select(
        surrogate_key("invoice_id", "transaction_id", "created_at").alias("pk"), *typed.columns
    )


def stage_rates(raw: DataFrame) -> DataFrame:
    """Six quote columns; ``id`` and ``provider`` are renamed."""
    return raw.select(*[F.col(src).cast(dtype).alias(dst) for src, dst, dtype in RATE_COLUMNS])


def filter_matches(matches: DataFrame, expert_type: str | None = None,
                   opinion: str | None = None) -> DataFrame:
    """Keep opinions of one expert type and/or one opinion (exact text; NULL never matches)."""
    cond = F.lit(True)
    if expert_type is not None:
        cond = cond & (F.col("expert_type") == F.lit(expert_type))
    if opinion is not None:
        cond = cond & (F.col("expert_opinion") == F.lit(opinion))
    return matches.where(cond)
