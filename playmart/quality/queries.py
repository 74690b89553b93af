"""Data quality audits. Each one runs against a dataset directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import union_with_label, union_all
from playmart.plans.staging import LOAD_ERRORS, get_error_rows
from playmart.plans.star import DerivedStar
from playmart.quality import deliveries, integrity, matching
from playmart.quality.profile import profile_columns
from playmart.sources.dataset import read_delivery, read_history, read_table
from playmart.sources.raw import RawSource
from playmart.sources.records import decode
from playmart.sources.warehouse import Warehouse


def _audit_each_source(
    audit: Callable[[RawSource], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return union_with_label(
        "source",
        {source.name: audit(source) for source in read_delivery(spark, data_dir)},
    )


def json_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, records and bytes under each folder of both raw sources."""
    return _audit_each_source(deliveries.folder_inventory, spark, data_dir)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the JSON keys in each source and whether each is mapped to a column."""
    return _audit_each_source(deliveries.key_drift, spark, data_dir)


def max_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values over each string column's length limit and report the maximum length found."""
    return _audit_each_source(deliveries.length_violations, spark, data_dir)


def load_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed casts of raw values for each numeric column."""
    return _audit_each_source(deliveries.coercion_failures, spark, data_dir)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records to the load errors table and return the location and first error of each."""
    errors = union_all(
        get_error_rows(source, decode(source))
        for source in read_delivery(spark, data_dir)
    )
    return Warehouse.scratch(spark).append(LOAD_ERRORS, errors).drop("body")


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column for nulls, empty strings, cardinality, skew and maximum length."""
    names = ("app_events", "song_catalog")
    return union_with_label(
        "table_name",
        {name: profile_columns(read_table(spark, data_dir, name)) for name in names},
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each NOT NULL constraint in the star schema."""
    return integrity.audit_required_values(read_history(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys with their play counts."""
    return integrity.find_key_conflicts(DerivedStar(read_history(spark, data_dir)))


def star_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned plays, plays with join fan-out and unreferenced rows for each dimension."""
    return integrity.audit_orphans(DerivedStar(read_history(spark, data_dir)))


def title_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the title join by day: matches, dropped events, fan-out and artist mismatches."""
    return matching.audit_daily_matches(read_history(spark, data_dir))


def title_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate catalog titles and the number of extra fact rows each produces."""
    return matching.find_duplicate_titles(read_history(spark, data_dir))


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that are missing from the catalog."""
    return matching.unmatched_songs(read_history(spark, data_dir))


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy catalog match for each unmatched title that differs only by a typo or case."""
    return matching.find_fuzzy_matches(read_history(spark, data_dir))
