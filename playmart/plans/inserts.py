"""Inserts that enforce a table's NOT NULL and length constraints and generate its identity column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import (
    LoadRefused,
    first_missing_column,
    first_overlong_column,
)
from playmart.operators.identity import with_identity
from playmart.schema import Field, Table
from playmart.session import run_concurrently
from playmart.sources.warehouse import Warehouse, new_load_id
from playmart.storage import HadoopPath
from playmart.writing import write_files

# Table property holding the latest load's identity seed and the first piece that can contain that id or a higher one.
_IDENTITY_BOOKMARK_KEY = "numbering"

_ACCEPTED_PREDICATE = "missing_column IS NULL AND overlong_column IS NULL"


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table, which stores rejected rows untruncated with their first null or overlong column."""
    fields = [
        Field(field.name, field.data_type)
        for field in table.fields
        if field.name != table.identity
    ]
    violation_fields = (
        Field("missing_column", "string"),
        Field("overlong_column", "string"),
    )
    return Table(f"{table.name}_rejected", (*fields, *violation_fields))


def rejected_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the quarantined rows for the table's current loads."""
    warehouse.create(get_quarantine_table(table))
    return warehouse.read(get_quarantine_table(table), warehouse.loads(table))


def insert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append rows to a table as one load and return them as stored.

    Rows that violate a NOT NULL or length constraint are quarantined; if `strict`, they raise `LoadRefused`
    and nothing is stored. Identity values continue from the highest stored id. The write is skipped if the table
    already contains `load_id`.
    """
    table, load_id = warehouse.as_recorded(table), load_id or new_load_id()
    if warehouse.has_load(table, load_id) or not (
        table.required_columns or table.limits or table.identity
    ):
        return warehouse.append(table, df, load_id)
    with warehouse.draft(table) as draft_dir:
        if table.identity:
            accepted, rejected = _prepare_identity_rows(
                table, _with_violations(table, df), f"{draft_dir}/unnumbered"
            )
            has_rejected_rows = not rejected.isEmpty()
        else:
            rejected = _write_by_validity(table, _with_violations(table, df), draft_dir)
            has_rejected_rows = HadoopPath(
                warehouse.spark, f"{draft_dir}/outcome=rejected"
            ).exists()
        if strict and has_rejected_rows:
            missing_column, overlong_column = rejected.select(
                "missing_column", "overlong_column"
            ).first()
            raise LoadRefused(
                table.name,
                "null_value" if missing_column else "too_long",
                missing_column or overlong_column,
            )

        def write_quarantine() -> None:
            if has_rejected_rows or warehouse.has_load(
                get_quarantine_table(table), load_id
            ):
                warehouse.write_load(get_quarantine_table(table), rejected, load_id)

        if table.identity:
            seed, next_piece = _get_next_id(warehouse, table)

            def write_with_ids() -> None:
                table.store(
                    table.conform(with_identity(accepted, table.identity, seed)),
                    f"{draft_dir}/numbered",
                )

            run_concurrently(warehouse.spark, write_quarantine, write_with_ids)
            warehouse.publish(
                table,
                f"{draft_dir}/numbered",
                load_id,
                properties={_IDENTITY_BOOKMARK_KEY: [seed, next_piece]},
            )
        else:
            write_quarantine()
            warehouse.publish(table, f"{draft_dir}/outcome=accepted", load_id)
    return warehouse.read(table, [load_id])


def _with_violations(table: Table, df: DataFrame) -> DataFrame:
    violations = {
        "missing_column": first_missing_column(table),
        "overlong_column": first_overlong_column(table),
    }
    return get_quarantine_table(table).conform(df.withColumns(violations))


def _write_by_validity(
    table: Table, checked_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the rows in one pass, partitioned into accepted and rejected, and return the rejected rows."""
    labeled_df = checked_df.withColumn(
        "outcome", F.when(F.expr(_ACCEPTED_PREDICATE), "accepted").otherwise("rejected")
    )
    table.store_by_outcome(labeled_df, output_dir)
    return (
        labeled_df.sparkSession.read.schema(labeled_df.schema)
        .parquet(output_dir)
        .filter("outcome = 'rejected'")
    )


def _prepare_identity_rows(
    table: Table, checked_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows so their positions are stable for id assignment, and return (accepted, rejected).

    Rejected rows sort last in each file, so they leave no gaps in the ids. This is cheaper than partitioning by
    outcome, since sorting on one flag needs no row comparisons. The table layout is applied when ids are assigned.
    """
    is_accepted = F.expr(_ACCEPTED_PREDICATE)
    write_files(checked_df.sortWithinPartitions(~is_accepted), output_dir)
    materialized_df = checked_df.sparkSession.read.schema(checked_df.schema).parquet(
        output_dir
    )
    return materialized_df.filter(is_accepted), materialized_df.filter(~is_accepted)


def _get_next_id(warehouse: Warehouse, table: Table) -> tuple[int, int]:
    """Return the highest stored id plus one, and a bookmark that lets the next insert skip pieces already scanned."""
    seed, first_piece = warehouse.properties(table).get(_IDENTITY_BOOKMARK_KEY, (0, 0))
    if unscanned := [
        piece for piece in warehouse.pieces(table) if piece.number >= first_piece
    ]:
        max_id = (
            warehouse.read_pieces(table, unscanned)
            .agg(F.max(table.identity))
            .first()[0]
        )
        seed, first_piece = (
            seed if max_id is None else max(seed, max_id + 1)
        ), unscanned[-1].number + 1
    return seed, first_piece
