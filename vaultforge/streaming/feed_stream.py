"""Streaming the landed feed: quarantine, hub appends and continuous vault loads.

Files are read in landing order, by default one file per micro-batch; where
snapshots land in several files, ``files_per_batch=None`` takes all that have landed
since the last run at once. Every sink is a
``foreachBatch`` that writes each micro-batch's output to a folder named by its
epoch, replaced whole when an epoch runs again. Together with the stream's
checkpoint (which replays an unfinished epoch with the same files) this gives
exactly-once results across restarts: nothing is lost and nothing repeated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.functions import hash_key, parse_whole
from vaultforge.model import BEER_SOURCE, BEER_VAULT, HASH_KEY, SOURCE, VALID_FROM, VALID_TO
from vaultforge.operators.staging import cleanse, dedupe, quarantine, valid_keys
from vaultforge.sources.store import COUNT_COLUMNS, VaultStore
from vaultforge.sources.tables import FEED_SCHEMA, write_parquet

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("id", T.StringType()),
        T.StructField("brewery_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, each, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def quarantine_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Divert rows with invalid keys to ``<out_root>/quarantine``; valid rows go on,
    unchanged, to ``<out_root>/valid`` for staging. Returns the quarantine table."""

    def each(batch: DataFrame, epoch: int) -> None:
        # Both read the landed files: the quarantine needs few columns, and cached rows take
        # several times the room of the files.
        write_parquet(quarantine(batch), f"{out_root}/quarantine/epoch={epoch}")
        write_parquet(batch.where(valid_keys(batch)), f"{out_root}/valid/epoch={epoch}")

    _run(read_landing(spark, landing, files_per_batch), each, checkpoint)
    return _read_epochs(spark, f"{out_root}/quarantine", QUARANTINE_SCHEMA)


def _with_waiting(
    rows: DataFrame, batches: DataFrame, path: str, epoch: int, released: Callable[[int], bool] | None = None
) -> DataFrame:
    """The rows and those that waited since the last epoch for their batch to be scheduled.

    Rows whose batch ``batches`` still lacks are stored for the next epoch. ``released`` tells
    whether the waiting rows of a batch were taken up already."""
    waited = _read_epochs(rows.sparkSession, f"{path}/epoch={epoch - 1}", rows.schema)
    if released:
        gone = [r.batch_id for r in waited.select("batch_id").distinct().collect() if released(r.batch_id)]
        waited = waited.where(~F.col("batch_id").isin(gone))
    rows = rows.unionByName(waited)
    unknown = rows.join(batches.select("batch_id"), "batch_id", "left_anti").select(*rows.columns)
    write_parquet(unknown, f"{path}/epoch={epoch}", check_inputs=False)
    return rows


def _append_stream(
    spark: SparkSession,
    landing: str,
    batches: DataFrame,
    table: str,
    keys: list[str],
    known: DataFrame,
    columns: dict[str, Column],
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Append a row to ``table`` for each key that ``known`` lacks, dated by the earliest snapshot
    holding it.

    Each micro-batch writes candidate rows (keys not in ``known`` and not already
    appended with an earlier or equal date). A batch that landed late but
    holds an earlier snapshot writes the earlier date; the appended rows
    are the earliest candidate per key, so landing order does not change them.
    Keys of a batch that ``batches`` lacks wait until a run knows it, whether or not
    more files have landed by then.

    Stored keys are joined by sorting, never by broadcast: every micro-batch would send
    them all through the driver again.
    """
    snapshots = batches.select("batch_id", F.col("snapshot_at").cast("timestamp_ntz").alias("_at"))
    schema = BEER_VAULT.schema(table)
    appended, waiting, released = (f"{out_root}/{table}_{name}" for name in ("appends", "unscheduled", "released"))

    def candidates(seen: DataFrame) -> DataFrame:
        dated = seen.join(snapshots, "batch_id").groupBy(*keys).agg(F.min("_at").alias(VALID_FROM))
        rows = dated.select(hash_key(*keys).alias(HASH_KEY), VALID_FROM, F.lit(BEER_SOURCE).alias(SOURCE), *(c.alias(n) for n, c in columns.items()))
        return rows.join(known.select(HASH_KEY).hint("merge"), HASH_KEY, "left_anti").select(*schema.fieldNames())

    def each(batch: DataFrame, epoch: int) -> None:
        seen = batch.where(valid_keys(batch)).select("batch_id", *keys).distinct()
        rows = candidates(_with_waiting(seen, batches, waiting, epoch))
        earlier = _read_epochs(spark, appended, T.StructType(schema.fields + [T.StructField("epoch", T.LongType())]))
        earlier = earlier.where(F.col("epoch") < epoch).groupBy(HASH_KEY).agg(F.min(VALID_FROM).alias("_known"))
        fresh = rows.join(earlier.hint("merge"), HASH_KEY, "left").where(F.col("_known").isNull() | (F.col(VALID_FROM) < F.col("_known")))
        # The plan reads only earlier epochs' folders (pruned by the epoch filter),
        # so replacing this epoch's folder on a replay cannot lose its input.
        write_parquet(fresh.drop("_known"), f"{appended}/epoch={epoch}", check_inputs=False)

    _run(read_landing(spark, landing, files_per_batch), each, checkpoint)
    # What has waited and is scheduled now. Rows that a later epoch took up already are candidates
    # a second time, which changes nothing.
    seen = T.StructType([FEED_SCHEMA["batch_id"], *(FEED_SCHEMA[k] for k in keys)])
    write_parquet(candidates(_read_epochs(spark, waiting, seen).distinct()), released, check_inputs=False)
    found = _read_epochs(spark, appended, schema).unionByName(_read_epochs(spark, released, schema))
    rest = [c for c in schema.fieldNames() if c != HASH_KEY]
    first = found.groupBy(HASH_KEY).agg(F.min(F.struct(VALID_FROM, *(c for c in rest if c != VALID_FROM))).alias("_r"))
    return first.select(HASH_KEY, *(F.col(f"_r.{c}") for c in rest))


def hub_append_stream(
    spark: SparkSession,
    landing: str,
    batches: DataFrame,
    hub: DataFrame,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Append the beer keys that the hub lacks, as ``_append_stream`` does; returns them."""
    columns = {"id": parse_whole("id")}
    return _append_stream(spark, landing, batches, "hub_beer", ["id"], hub, columns, out_root, checkpoint, files_per_batch)


def effectivity_open_stream(
    spark: SparkSession,
    landing: str,
    batches: DataFrame,
    satl: DataFrame,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Open a period for each brewery-beer pair without an open one, as ``_append_stream`` does;
    returns the periods opened.

    A micro-batch is only part of the source, so pairs that it lacks are not closed: a beer
    that moved has open periods with both breweries until a whole snapshot is loaded."""
    open_rows = satl.where(F.col(VALID_TO).isNull())
    columns = {VALID_TO: F.lit(None).cast("timestamp_ntz")}
    return _append_stream(
        spark, landing, batches, "satl_brewery_beer", ["brewery_id", "id"], open_rows, columns, out_root, checkpoint,
        files_per_batch,
    )


def _last_epoch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last epoch that the stream finished."""
    try:
        done = spark.read.text(f"{checkpoint}/commits").select("_metadata.file_name").distinct().collect()
    except AnalysisException:
        return None
    return max((int(r.file_name) for r in done), default=None)


def stream_load_id(checkpoint: str, epoch: int, batch_id: int) -> int:
    """A positive 60-bit load id, the same for every replay of one stream's epoch."""
    return int(hashlib.md5(f"{checkpoint}#{epoch}#{batch_id}".encode()).hexdigest()[:15], 16)


def vault_stream_load(
    spark: SparkSession,
    landing: str,
    batches: DataFrame,
    store: VaultStore,
    checkpoint: str,
    staging_root: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Load landed feed files into the vault as they arrive.

    A micro-batch is only part of the source, so keys it lacks are not closed
    (``close_missing=False``); changed keys still get new versions and their
    old versions close. The rows of each batch in a micro-batch are loaded on
    their own, in landing order, stamped with that batch's landing time, which
    grows in landing order even when an older snapshot lands late. Load ids
    come from the stream's checkpoint, the epoch and the batch: a replayed
    epoch skips what it already committed, and a second stream into the same
    vault never reuses an id. A batch may land in several files: what comes after
    the first is loaded at the next free time. Rows of a batch that ``batches``
    lacks wait until a run knows it, whether or not more files have landed by then.
    """
    from vaultforge.plans.loading import load_batch

    landed = batches.select("batch_id", "landed_at")

    waiting = f"{staging_root}/unscheduled"

    def load(rows: DataFrame, staged_path: str, load_id_of: Callable[[int], int]) -> None:
        write_parquet(dedupe(cleanse(rows)), staged_path, check_inputs=False)
        staged = spark.read.parquet(staged_path)
        parts = (
            staged.select("batch_id").distinct().join(landed, "batch_id")
            .orderBy("landed_at", "batch_id").collect()
        )
        for part in parts:
            load_id = load_id_of(part.batch_id)
            if store.is_committed(load_id):
                continue
            rows = staged.where(F.col("batch_id") == part.batch_id)
            latest, ts = store.latest_timestamp(), part.landed_at
            if latest is not None and ts <= latest:
                ts = latest + dt.timedelta(microseconds=1)
            load_batch(store, rows, load_id, ts, part.batch_id, close_missing=False)

    def released_id(epoch: int, batch_id: int) -> int:
        return stream_load_id(f"{checkpoint}#waiting", epoch, batch_id)

    def each(batch: DataFrame, epoch: int) -> None:
        rows = _with_waiting(batch, batches, waiting, epoch, lambda b: store.is_committed(released_id(epoch - 1, b)))
        load(rows, f"{staging_root}/epoch={epoch}", lambda b: stream_load_id(checkpoint, epoch, b))

    _run(read_landing(spark, landing, files_per_batch), each, checkpoint)
    last = _last_epoch(spark, checkpoint)
    if last is not None:
        rows = _read_epochs(spark, f"{waiting}/epoch={last}", FEED_SCHEMA).join(landed.select("batch_id"), "batch_id", "left_semi")
        if not rows.isEmpty():
            load(rows, f"{staging_root}/released={last}", lambda b: released_id(last, b))
    return store.commit_log().select("load_id", "load_ts", "batch_id", *COUNT_COLUMNS)
