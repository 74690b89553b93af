"""Exact deduplication of Parquet files with stateful streaming, using only built-in Spark operators.

State is stored on disk in RocksDB and never expires. For each digest it holds an anchor: the id and locator (file path
and row index) of the first document seen with that digest. Texts are not stored. When a digest repeats, both texts
are fetched by locator and compared byte for byte, so a hash collision cannot merge different texts. Each micro-batch
is appended to a ledger exactly once, and later runs process only new files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.expressions import bytes_or_empty
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.session import configured, materialize, scratch_folder, new_scratch_path
from playmart.storage import HadoopPath
from playmart.streaming.runner import DEFAULT_BATCH_BYTES, StreamJob, file_stream

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All state stores on an executor share this memory limit, regardless of the number of partitions and keys.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Disable preallocation, which reserves megabytes of disk even for a store with only a few keys.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

_LOCATOR_COLUMNS = ["file", "row"]
_DOCUMENT_SCHEMA = "doc_id long, file string, row long"
_LEDGER_SCHEMA = f"{_DOCUMENT_SCHEMA}, digest binary, anchor struct<{_DOCUMENT_SCHEMA}>, collided binary"

# Fetches that touch at most this many files filter on the file path, so the scan prunes all other files.
_MAX_NAMED_FILES = 10_000


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


class DedupStream:
    """Incrementally deduplicate the documents (doc_id, text) in `source`, a Parquet file or a growing directory.

    `folder` persists the state and ledger between runs; without it, the stream starts from scratch. Processed files
    must stay in place. Texts are compared by their bytes, with null treated as empty. Other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._digest = digest
        self._folder = folder or new_scratch_path(spark, "dedup")
        self._schema = spark.read.parquet(source).schema
        self.checkpoint = f"{self._folder}/checkpoint"

    def catch_up(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DedupStream:
        """Process all new files in micro-batches of about `batch_bytes`."""
        parent, slash, name = self._source.rpartition("/")
        # A glob pattern lets the source be either a single file or a directory.
        source_df = (
            file_stream(self._spark, batch_bytes)
            .schema(self._schema)
            .parquet(f"{parent}{slash}{{{name}}}")
        )
        digest = self._digest(bytes_or_empty()).alias("digest")
        incoming_df = source_df.select(
            F.col("doc_id").cast("long"), *_locator_columns(source_df), digest
        )
        # The timestamp is fixed per micro-batch, even on replay, so an anchor never changes.
        by_digest = incoming_df.withColumn("since", F.current_timestamp()).groupBy(
            "digest"
        )
        state_df = by_digest.agg(
            F.min(F.struct("since", "doc_id", *_LOCATOR_COLUMNS)).alias("anchor"),
            F.count("*").alias("seen"),
        )
        with configured(self._spark, _ROCKSDB_STATE_CONF):
            StreamJob(
                union_all([incoming_df, state_df]), self._record, "update"
            ).catch_up(self.checkpoint)
        return self

    def ledger(self) -> DataFrame:
        """Return each processed document's locator, digest and anchor, plus its bytes on a hash collision."""
        ledger_dir = f"{self._folder}/ledger"
        if not HadoopPath(self._spark, ledger_dir).exists():
            return (
                self._spark.range(0)
                .select(F.lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("none"))
                .select("none.*")
            )
        return (
            self._spark.read.schema(_LEDGER_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(ledger_dir)
        )

    def groups(self) -> DataFrame:
        """Return one row per document: doc_id, keep_id, group_size, kept, digest, and its locator.

        Exactly one row is kept per duplicate group: the one with the highest doc_id, with null ids ranked lowest.
        If that row is repeated, its last occurrence is kept. Empty input returns no rows.
        """
        # Group by anchor, splitting off hash collisions. The flag distinguishes an empty text that collided.
        group_key = F.struct(
            "anchor.file",
            "anchor.row",
            F.isnull("collided").alias("plain"),
            bytes_or_empty("collided"),
        )
        members_df = self.ledger().withColumn("group", group_key)
        row_key = F.struct("doc_id", *_LOCATOR_COLUMNS)
        group_stats_df = members_df.groupBy("group").agg(
            F.max(row_key).alias("keeper"), F.count("*").alias("size")
        )
        joined_df = lookup_join(
            members_df,
            materialize(group_stats_df.filter("size > 1")),
            ["group"],
            "left",
        )
        kept_row_key = F.coalesce("keeper", row_key)
        return joined_df.select(
            "doc_id",
            kept_row_key["doc_id"].alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (kept_row_key == row_key).alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        return self._fetch(self.groups().filter("kept"), lambda df: [df["*"]]).select(
            "content.*"
        )

    def _record(self, batch_df: DataFrame, load_id: str) -> None:
        """Append a micro-batch to the ledger. The batch contains both new documents and the state of their digests."""
        entry_path = HadoopPath(self._spark, f"{self._folder}/ledger/{load_id}")
        with scratch_folder(self._spark, "dedup-batch") as scratch_dir:
            # Consuming the batch commits the state, so a replayed batch must be consumed too.
            batch_df.write.parquet(f"{scratch_dir}/batch")
            if entry_path.exists():
                return
            batch_df = self._spark.read.schema(batch_df.schema).parquet(
                f"{scratch_dir}/batch"
            )
            incoming_df = batch_df.filter("seen IS NULL").select(
                "doc_id", *_LOCATOR_COLUMNS, "digest"
            )
            repeated_df = materialize(
                batch_df.filter("seen > 1")
                .select("digest", "anchor")
                .hint("rebalance"),
                scratch_dir,
            )
            anchor = F.coalesce(
                F.col("anchor").dropFields("since"),
                F.struct("doc_id", *_LOCATOR_COLUMNS),
            )
            joined_df = lookup_join(incoming_df, repeated_df, ["digest"], "left")
            staging_path, staged_df = self._draft(
                joined_df.withColumns(
                    {"is_hit": F.isnotnull("anchor"), "anchor": anchor}
                )
            )
            collisions_df = self._collisions(
                staged_df.filter("is_hit"), repeated_df.select("anchor.*"), scratch_dir
            )
            if collisions_df.count():
                staging_path, _ = self._draft(
                    staged_df.join(collisions_df, _LOCATOR_COLUMNS, "left")
                )
        staging_path.move_to(entry_path)

    def _draft(self, entries_df: DataFrame) -> tuple[HadoopPath, DataFrame]:
        staging_dir = f"{self._folder}/drafts/{uuid.uuid4().hex}"
        entries_df.write.parquet(staging_dir)
        return HadoopPath(self._spark, staging_dir), self._spark.read.schema(
            entries_df.schema
        ).parquet(staging_dir)

    def _collisions(
        self, matches_df: DataFrame, anchors_df: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return the locator and `collided` bytes of each digest match whose text differs from its anchor's."""
        anchors_df = anchors_df.select(*_LOCATOR_COLUMNS)
        texts_df = self._fetch(
            matches_df.select(*_LOCATOR_COLUMNS).union(anchors_df),
            lambda _: [bytes_or_empty().alias("text")],
            scratch_dir,
        )
        digest = self._digest(F.col("content.text")).alias("digest")
        texts_df = materialize(
            texts_df.select(*_LOCATOR_COLUMNS, "content.text", digest), scratch_dir
        )
        expected_df = texts_df.join(anchors_df, _LOCATOR_COLUMNS, "semi").select(
            "digest", F.col("text").alias("expected")
        )
        mismatched_df = lookup_join(texts_df, expected_df, ["digest"]).filter(
            "text != expected"
        )
        return mismatched_df.select(*_LOCATOR_COLUMNS, F.col("text").alias("collided"))

    def _fetch(
        self,
        locators_df: DataFrame,
        select_columns: Callable[[DataFrame], list[Column]],
        scratch_dir: str | None = None,
    ) -> DataFrame:
        """Fetch source rows by locator, returning the locator and a `content` struct of the selected columns.

        Locators are encoded as a bitmap, which is usually small enough to broadcast and so avoids shuffling text.
        """
        word_index = F.expr("row div 64").alias("word")
        bit_mask = F.expr("shiftleft(1L, int(row % 64))")
        bitmap_df = locators_df.groupBy("file", word_index).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        bitmap_df = materialize(bitmap_df.hint("rebalance"), scratch_dir)
        files = [
            row.file
            for row in bitmap_df.select("file").distinct().take(_MAX_NAMED_FILES + 1)
        ]
        source_df = self._spark.read.schema(self._schema).parquet(self._source)
        located_df = source_df.select(
            *_locator_columns(source_df),
            F.struct(*select_columns(source_df)).alias("content"),
        )
        if len(files) <= _MAX_NAMED_FILES:
            located_df = located_df.filter(F.col("file").isin(files))
        joined_df = located_df.select("*", word_index).join(bitmap_df, ["file", "word"])
        return joined_df.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(
            *located_df.columns
        )


def _locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by staging it as Parquet and running `DedupStream`. All columns are preserved."""
    source = new_scratch_path(docs_df.sparkSession, "documents")
    docs_df.write.parquet(source)
    return DedupStream(docs_df.sparkSession, source).catch_up().survivors()
