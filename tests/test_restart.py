"""Tests that completed work survives a process restart, even though each process has its own in-memory catalog."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet

from playmart.model import ALL_TABLES, EVENTS_STAGING, SONGPLAYS
from playmart.plans import etl
from playmart.plans.sql import TABLE_ROW_COUNTS
from playmart.session import materialize, session_builder
from playmart.sources.dataset import read_history
from playmart.sources.warehouse import Warehouse
from playmart.streaming import spells
from playmart.streaming.runner import StreamJob, file_stream
from playmart.streaming.sql import STREAM_LISTENING_SPELLS
from tests.comparing import assert_matches_sql, to_multiset


def _make_sessionization_job(warehouse, input_dir):
    return spells.spells_feed(
        warehouse,
        file_stream(warehouse.spark).schema(EVENTS_STAGING.schema).parquet(input_dir),
    )


def first_process(work_dir, data_dir):
    """Run the ETL through the fact table, then fail a stream between applying a batch and checkpointing it."""
    builder = (
        session_builder().master("local[2]").config("spark.sql.shuffle.partitions", "2")
    )
    spark = builder.config("spark.checkpoint.dir", f"{work_dir}/shared").getOrCreate()
    warehouse = Warehouse(spark, "restarted", f"{work_dir}/database")
    etl.resume_run(warehouse, read_history(spark, data_dir), "nightly", until=SONGPLAYS)
    materialize(warehouse.read(SONGPLAYS)).write.parquet(f"{work_dir}/fact")
    job = _make_sessionization_job(warehouse, f"{work_dir}/inbox")

    def apply_then_fail(batch_df, load_id):
        job.apply_batch(batch_df, load_id)
        raise InterruptedError

    StreamJob(job.stream, apply_then_fail).catch_up(f"{work_dir}/checkpoint")


def test_etl_run_and_stream_resume_in_new_process(spark, odd_dir, tmp_path):
    event_log = pyarrow.parquet.read_table(f"{odd_dir}/app_events.parquet")
    (tmp_path / "inbox").mkdir()
    pyarrow.parquet.write_table(event_log[:300], tmp_path / "inbox/1.parquet")
    script = f"from {__name__} import first_process; first_process({str(tmp_path)!r}, {odd_dir!r})"
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, capture_output=True, timeout=600
    )
    assert b"InterruptedError" in result.stderr
    assert not list((tmp_path / "shared").rglob("*.parquet"))

    warehouse = Warehouse(spark, "restarted", str(tmp_path / "database"))
    etl.resume_run(warehouse, read_history(spark, odd_dir), "nightly")
    assert list(etl.get_completed_tables(warehouse, "nightly").values()) == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    assert to_multiset(spark.table("restarted.songplays")) == to_multiset(
        spark.read.parquet(str(tmp_path / "fact"))
    )
    assert_matches_sql(warehouse.row_counts(ALL_TABLES), TABLE_ROW_COUNTS, odd_dir)

    pyarrow.parquet.write_table(event_log[300:], tmp_path / "inbox/2.parquet")
    _make_sessionization_job(warehouse, str(tmp_path / "inbox")).catch_up(
        str(tmp_path / "checkpoint")
    )
    sessions_df = warehouse.read(spells.LISTENING_SESSIONS).drop("first_ms", "last_ms")
    assert_matches_sql(sessions_df, STREAM_LISTENING_SPELLS, odd_dir)

    etl.drop_core_tables(warehouse)
    assert not (tmp_path / "database/songplays").exists()
