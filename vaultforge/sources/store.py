"""Versioned Parquet home of one vault, restartable load by load.

Parquet has no UPDATE or MERGE, and overwriting a folder that a plan reads
destroys it. The store therefore never rewrites what it reads:

* a load writes what it changed, in a folder of its own: new hub and link rows,
  satellite rows that it opened, and satellite rows that it closed. A load that
  changes nothing writes no row;
* readers merge these changes: an open satellite row counts until a later load
  holds it as closed;
* a small record (``<root>/_state/version=<n>/``) lists the folders that make up
  the vault and the loads in it. The newest record is the vault, so a change
  becomes visible as a whole when its record is written, and a run that stopped
  before leaves nothing that readers see. Running it again replaces its folders.

``compact`` merges the folders of many loads, and ``roll_back`` undoes loads; both
only write a new record (and merged files), so readers are never disturbed. One
process at a time may write to a store.

A store may start from existing tables (``base_dir``) that it only reads.
"""

from __future__ import annotations

import contextlib
import copy
import datetime as dt
import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.functions import ts_literal
from vaultforge.model import BEER_VAULT, HASH_KEY, VALID_FROM, VALID_TO, VaultModel
from vaultforge.sources.tables import read_table, write_parquet

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("hub_beer_rows", T.LongType()),
        T.StructField("hub_brewery_rows", T.LongType()),
        T.StructField("link_rows", T.LongType()),
        T.StructField("satl_rows", T.LongType()),
        T.StructField("satl_open_rows", T.LongType()),
        T.StructField("sat_beer_rows", T.LongType()),
        T.StructField("sat_beer_open_rows", T.LongType()),
        T.StructField("sat_brewery_rows", T.LongType()),
        T.StructField("sat_brewery_open_rows", T.LongType()),
    ]
)
COUNT_COLUMNS = [f.name for f in COMMIT_SCHEMA.fields[3:]]
STATE_SCHEMA = "version long, state string"
IS_OPEN = T.StructField("is_open", T.BooleanType())

# What a folder of satellite rows holds: whole rows of any, only open or only closed
# validity, or one load's changes, in which a closed row replaces an older open one.
ANY, OPEN, CLOSED, CHANGES = "any", "open", "closed", "changes"
HOLDS = {ANY: "true", OPEN: "valid_to IS NULL", CLOSED: "valid_to IS NOT NULL"}
# Size of the files that compaction writes.
FILE_BYTES = 256 << 20


class VaultStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: VaultModel = BEER_VAULT,
        base_dir: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = model
        self.base_dir = base_dir
        self._in_one = False
        self._version, self._state = self._newest()

    # ---- the record of what is in the vault --------------------------------
    def _newest(self) -> tuple[int, dict]:
        """The newest record. ``parts`` lists the folders of each table (``path`` is null for the
        base tables), ``loads`` the loads in time order with the table sizes after each,
        ``counts`` the sizes now (null if unknown), and ``arrivals`` the sizes after each batch
        in the order of arrival, where batches are loaded as they land."""
        try:
            records = self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/_state")
            newest = records.agg(F.max("version")).first()[0]
        except AnalysisException:
            newest = None
        if newest is not None:
            row = records.where(F.col("version") == newest).select("state").first()
            return newest, json.loads(row.state)
        whole = [{"path": None, "holds": ANY, "ts": None, "before": None}] if self.base_dir else []
        return 0, {"parts": {t: list(whole) for t in self.model.tables}, "loads": [], "counts": None, "arrivals": []}

    def _save(self) -> None:
        """Make the vault's new state visible, unless it is part of a larger change."""
        if self._in_one:
            return
        version = self._version + 1
        row = self.spark.createDataFrame([(json.dumps(self._state),)], "state string").coalesce(1)
        write_parquet(row, f"{self.root}/_state/version={version}", check_inputs=False)
        self._version = version

    @contextlib.contextmanager
    def in_one(self):
        """Several changes that become visible together, at the end, or not at all."""
        before = copy.deepcopy(self._state)
        self._in_one = True
        try:
            yield
        except BaseException:
            self._state = before
            raise
        finally:
            self._in_one = False
        self._save()

    def commit_log(self) -> DataFrame:
        """One row per load, with the table sizes right after it."""
        return self._log_frame(self._state["loads"])

    def arrival_log(self) -> DataFrame:
        """One row per batch loaded as it landed, with the table sizes right after its arrival."""
        return self._log_frame(self._state["arrivals"])

    def _log_frame(self, records: list[dict]) -> DataFrame:
        rows = [[_time(r[c]) if c == "load_ts" else r[c] for c in COMMIT_SCHEMA.fieldNames()] for r in records]
        return self.spark.createDataFrame(rows, COMMIT_SCHEMA)

    def committed(self) -> list[tuple[int, dt.datetime]]:
        """(load_id, load_ts) of all loads in time order."""
        return [(r["load_id"], _time(r["load_ts"])) for r in self._state["loads"]]

    def is_committed(self, load_id: int) -> bool:
        return any(i == load_id for i, _ in self.committed())

    def has_arrived(self, batch_id: int) -> bool:
        return any(r["batch_id"] == batch_id for r in self._state["arrivals"])

    def commit(self, load_id: int, load_ts: dt.datetime, batch_id: int, counts: dict) -> None:
        """Add the folders a load wrote; from then on readers see the load."""
        for table in self.model.tables:
            self._add(table, load_id, load_ts)
        record = {"load_id": load_id, "load_ts": load_ts.isoformat(), "batch_id": batch_id}
        self._state["counts"] = {c: int(counts[c]) for c in COUNT_COLUMNS}
        self._state["loads"].append(record | self._state["counts"])
        self._save()

    def commit_arrival(self, batch_id: int) -> None:
        """Note that a batch has arrived, with the table sizes now."""
        load = next(r for r in self._state["loads"] if r["batch_id"] == batch_id)
        self._state["arrivals"].append(load | self._state["counts"])
        self._save()

    def _add(self, table: str, load_id: int, ts: dt.datetime) -> None:
        holds = CHANGES if self.model.is_satellite(table) else ANY
        part = {"path": self._folder(table, load_id), "holds": holds, "ts": ts.isoformat(), "before": None}
        self._state["parts"][table].append(part)

    # ---- reading tables ---------------------------------------------------
    def _read(self, table: str, parts: list[dict], extra: list[T.StructField] = []) -> DataFrame:
        """The rows of some parts. Those of one folder set come from one scan."""
        schema = self.model.schema(table)
        found = []
        for before in {p["before"] for p in parts}:
            paths = [p["path"] for p in parts if p["before"] == before]
            sources = []
            if None in paths:
                df = read_table(self.spark, self.base_dir, table)
                sources.append(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
            if folders := [p for p in paths if p]:
                df = self.spark.read.schema(T.StructType(schema.fields + extra)).option("basePath", f"{self.root}/{table}")
                sources.append(df.parquet(*folders).select(*schema.fieldNames(), *(f.name for f in extra)))
            found += [self._cut(table, df, before) for df in sources]
        return reduce(DataFrame.unionByName, found or [self.spark.createDataFrame([], T.StructType(schema.fields + extra))])

    def _cut(self, table: str, df: DataFrame, before: str | None) -> DataFrame:
        """The rows as they were before a time, for parts that hold rows of loads since undone."""
        if before is None:
            return df
        end = ts_literal(_time(before))
        df = df.where(F.col(VALID_FROM).isNull() | (F.col(VALID_FROM) < end))
        return df.withColumn(VALID_TO, F.when(F.col(VALID_TO) < end, F.col(VALID_TO))) if self.model.is_satellite(table) else df

    def _changes(self, table: str, is_open: bool) -> DataFrame | None:
        parts = [p for p in self._state["parts"][table] if p["holds"] == CHANGES]
        if not parts:
            return None
        return self._read(table, parts, [IS_OPEN]).where(F.col("is_open") == is_open).drop("is_open")

    def _whole(self, table: str, *holds: str) -> DataFrame:
        return self._read(table, [p for p in self._state["parts"][table] if p["holds"] in holds])

    def table(self, table: str) -> DataFrame:
        """The table as of the newest record."""
        if not self.model.is_satellite(table):
            return self._whole(table, ANY)
        if all(p["holds"] != CHANGES for p in self._state["parts"][table]):
            return self._whole(table, ANY, OPEN, CLOSED)
        return self.closed_rows(table).unionByName(self.open_rows(table))

    def tables(self) -> dict[str, DataFrame]:
        """All tables by name, as the views take them."""
        return {t: self.table(t) for t in self.model.tables}

    def open_rows(self, table: str) -> DataFrame:
        """Satellite rows with no valid_to.

        A load closes rows of one key and valid_from together, so these two columns tell which
        open rows a closed one replaces."""
        rows = self._whole(table, ANY, OPEN).where(F.col(VALID_TO).isNull())
        opened = self._changes(table, True)
        if opened is None:
            return rows
        closed = self._changes(table, False).select(F.col(HASH_KEY).alias("_k"), F.col(VALID_FROM).alias("_f"))
        same = F.col(HASH_KEY).eqNullSafe(F.col("_k")) & F.col(VALID_FROM).eqNullSafe(F.col("_f"))
        return rows.unionByName(opened).join(closed, same, "left_anti")

    def open_rows_by_key(self, table: str) -> DataFrame:
        """The same rows partitioned by hash key, as a load needs them.

        One shuffle serves both to drop what later loads closed and to bring together the rows
        of a key, where a join on key and valid_from would shuffle whole rows a second time."""
        rows = self._whole(table, ANY, OPEN).where(F.col(VALID_TO).isNull())
        opened = self._changes(table, True)
        if opened is None:
            return rows.repartition(HASH_KEY)
        closed = self._changes(table, False).select(HASH_KEY, VALID_FROM, F.lit(True).alias("_closed"))
        rows = rows.unionByName(opened).withColumn("_closed", F.lit(False))
        same = Window.partitionBy(HASH_KEY, VALID_FROM)
        both = rows.unionByName(closed, allowMissingColumns=True).repartition(HASH_KEY)
        return both.withColumn("_closed", F.max("_closed").over(same)).where(~F.col("_closed")).drop("_closed")

    def closed_rows(self, table: str) -> DataFrame:
        """Satellite rows with a valid_to."""
        rows = self._whole(table, ANY, CLOSED).where(F.col(VALID_TO).isNotNull())
        closed = self._changes(table, False)
        return rows if closed is None else rows.unionByName(closed)

    def latest_timestamp(self) -> dt.datetime | None:
        """Time of the latest load; before the first one, the latest timestamp stored."""
        if done := self.committed():
            return done[-1][1]
        self._state["counts"], latest = self._stats()
        return latest

    def counts(self) -> dict:
        """Rows of the six tables and open rows of the satellites."""
        if self._state["counts"] is None:
            self._state["counts"] = self._stats()[0]
        return self._state["counts"]

    def _stats(self) -> tuple[dict, dt.datetime | None]:
        """Sizes and latest timestamp of the stored tables, from one aggregate over all."""
        parts = []
        for t, label in TABLE_LABELS.items():
            if not self._state["parts"][t]:
                continue
            is_sat = self.model.is_satellite(t)
            stamp = F.greatest(VALID_FROM, VALID_TO) if is_sat else F.col(VALID_FROM)
            is_open = F.col(VALID_TO).isNull() if is_sat else F.lit(False)
            parts.append(self.table(t).select(F.lit(label).alias("label"), is_open.alias("is_open"), stamp.alias("t")))
        if not parts:
            return _as_counts({}), None
        rows = reduce(DataFrame.unionByName, parts).groupBy("label").agg(*_sizes(), F.max("t").alias("t")).collect()
        latest = max((r.t for r in rows if r.t is not None), default=None)
        return _as_counts({r.label: (r.n, r.o) for r in rows}), latest

    # ---- writing ----------------------------------------------------------
    def _folder(self, table: str, load_id: int | str) -> str:
        """Where a change is written: no record names this folder before the next one."""
        return f"{self.root}/{table}/load={load_id}-{self._version + 1}"

    def write_new_rows(self, table: str, load_id: int, df: DataFrame) -> None:
        """Write the rows a load appends to a hub or link.

        Rows are sorted by hash key within each file, so Parquet row-group
        statistics let key lookups skip most of the table.
        """
        cols = self.model.schema(table).fieldNames()
        out = df.select(*cols).sortWithinPartitions(HASH_KEY)
        write_parquet(out, self._folder(table, load_id), check_inputs=False)

    def append(self, table: str, load_id: int, ts: dt.datetime, df: DataFrame) -> DataFrame:
        """Append rows to one hub or link, outside a load of the whole vault; returns them."""
        self.write_new_rows(table, load_id, df)
        part = {"path": self._folder(table, load_id), "before": None}
        self._add(table, load_id, ts)
        self._state["counts"] = None
        self._save()
        return self._read(table, [part])

    def write_satellite(self, table: str, load_id: int, rows: DataFrame) -> None:
        """Write the satellite rows that a load opened and those it closed.

        Within each file rows are ordered by hash key (they arrive in that order
        from the load's per-key window), which keeps key lookups selective.
        """
        cols = self.model.schema(table).fieldNames()
        out = (
            rows.select(*cols)
            .withColumn("is_open", F.col(VALID_TO).isNull())
            .sortWithinPartitions("is_open", HASH_KEY)
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("is_open")
            .parquet(self._folder(table, load_id))
        )

    def counts_after(self, load_id: int) -> dict:
        """Counts after a load that is written but not committed: the counts now and what the
        load opened and closed. Only this load's output is read, not the vault."""
        parts = []
        for t, label in TABLE_LABELS.items():
            schema = T.StructType(self.model.schema(t).fields + [IS_OPEN] * self.model.is_satellite(t))
            df = self.spark.read.schema(schema).parquet(self._folder(t, load_id))
            is_open = F.col("is_open") if self.model.is_satellite(t) else F.lit(True)
            parts.append(df.select(F.lit(label).alias("label"), is_open.alias("is_open")))
        rows = reduce(DataFrame.unionByName, parts).groupBy("label").agg(*_sizes()).collect()
        out = dict(self.counts())
        for r in rows:
            out[r.label] += r.o
            if r.label in OPEN_LABELS:
                out[OPEN_LABELS[r.label]] += r.o - (r.n - r.o)
        return out

    def import_by_load(self, tables: dict[str, DataFrame]) -> None:
        """Take tables into an empty store as their loads would have left them: hub and link rows
        in a folder for each valid_from, closed satellite rows for each valid_to, and open rows
        apart from them."""
        for table, df in tables.items():
            is_sat = self.model.is_satellite(table)
            stamp = F.col(VALID_TO if is_sat else VALID_FROM)
            rows = df.where(stamp.isNotNull()) if is_sat else df
            load = F.coalesce(F.date_format(stamp, "yyyyMMddHHmmssSSSSSS"), F.lit("unknown"))
            rows = rows.withColumn("load", F.concat(F.lit("import-"), load))
            writer = rows.hint("rebalance", "load").write.mode("overwrite").partitionBy("load")
            writer.option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/{table}")
            loads = [r["load"] for r in rows.select("load").distinct().collect()]
            folders = [(f"{self.root}/{table}/load={name}", CLOSED if is_sat else ANY) for name in sorted(loads)]
            if is_sat:
                folders.append((self._folder(table, "import-open"), OPEN))
                write_parquet(df.where(stamp.isNull()), folders[-1][0], check_inputs=False)
            self._state["parts"][table] = [{"path": p, "holds": h, "ts": None, "before": None} for p, h in folders]
        self._save()

    # ---- undoing loads and merging their files --------------------------------
    def roll_back(self, t: dt.datetime, forget_arrivals: bool = True) -> None:
        """Undo every load from ``t`` on: rows valid from then are gone, and rows closed since
        are open again.

        Folders of undone loads leave the record. Of folders that hold rows of several loads, the
        record says up to which time they count. No row is rewritten. The batches of undone loads
        count as not arrived, unless ``forget_arrivals`` is false."""
        time = t.isoformat()
        kept = [r for r in self._state["loads"] if _time(r["load_ts"]) < t]
        undone = [p for parts in self._state["parts"].values() for p in parts if p["ts"] and _time(p["ts"]) >= t]
        if len(kept) == len(self._state["loads"]) and not undone and (kept or (latest := self._stats()[1]) is None or latest < t):
            return
        for table, parts in self._state["parts"].items():
            parts = [p for p in parts if p["ts"] is None or _time(p["ts"]) < t]
            if not kept or any(p["ts"] is None and p["path"] for p in parts):
                for p in parts:
                    if p["ts"] is None:
                        p["before"] = min(time, p["before"] or time, key=_time)
                        p["holds"] = ANY
            self._state["parts"][table] = parts
        self._state["loads"], self._state["counts"] = kept, None
        if kept and self._holds_only_loads():
            self._state["counts"] = {c: kept[-1][c] for c in COUNT_COLUMNS}
        if forget_arrivals:
            self._state["arrivals"] = [r for r in self._state["arrivals"] if _time(r["load_ts"]) < t]
        self._save()

    def _holds_only_loads(self) -> bool:
        """Whether each table consists of what the recorded loads wrote, on top of the base tables:
        nothing was merged, imported or appended apart from them."""
        written = [[p["ts"] for p in parts if p["path"]] for parts in self._state["parts"].values()]
        return all(len(times) == len(self._state["loads"]) and all(times) for times in written)

    def compact(self, table: str) -> None:
        """Merge the folders of a table into few large files, ordered by hash key.

        Of a satellite only closed rows are merged, if its open rows lie apart from them and from
        changes; otherwise the open rows are written anew too, free of merging on read."""
        parts = self._state["parts"][table]
        jobs = [(ANY, self.table(table), parts)]
        kept = []
        if self.model.is_satellite(table):
            kept = [p for p in parts if p["holds"] == OPEN and p["before"] is None]
            rest = [p for p in parts if p not in kept]
            mixed = any(p["holds"] != CLOSED for p in rest)
            jobs = [(CLOSED, self.closed_rows(table), rest)]
            if mixed:
                jobs.append((OPEN, self.open_rows(table), parts))
                kept = []
        for holds, df, read in jobs:
            files, size = self.files(table, read, HOLDS[holds]).agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0))).first()
            path = self._folder(table, f"merged-{holds}")
            out = df.repartitionByRange(max(1, min(files, -(-size // FILE_BYTES))), HASH_KEY).sortWithinPartitions(HASH_KEY)
            write_parquet(out, path, check_inputs=False)
            kept.append({"path": path, "holds": holds, "ts": None, "before": None})
        self._state["parts"][table] = kept
        self._save()

    def files(self, table: str, parts: list[dict] | None = None, where: str = "true") -> DataFrame:
        """The data files of a table that hold rows fitting ``where``, and their sizes."""
        parts = self._state["parts"][table] if parts is None else parts
        frames = [read_table(self.spark, self.base_dir, table) for p in parts if not p["path"]]
        for split in (True, False):  # changes are split into opened and closed rows
            if folders := [p["path"] for p in parts if p["path"] and (p["holds"] == CHANGES) == split]:
                reader = self.spark.read.schema(self.model.schema(table)).option("basePath", f"{self.root}/{table}")
                frames.append(reader.parquet(*folders))
        if not frames:
            return self.spark.createDataFrame([], "file_path string, file_size long")
        found = [df.where(where).select("_metadata.file_path", "_metadata.file_size") for df in frames]
        return reduce(DataFrame.union, found).distinct()


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


TABLE_LABELS = {
    "hub_beer": "hub_beer_rows",
    "hub_brewery": "hub_brewery_rows",
    "link_brewery_beer": "link_rows",
    "satl_brewery_beer": "satl_rows",
    "sat_beer": "sat_beer_rows",
    "sat_brewery": "sat_brewery_rows",
}
OPEN_LABELS = {
    "satl_rows": "satl_open_rows",
    "sat_beer_rows": "sat_beer_open_rows",
    "sat_brewery_rows": "sat_brewery_open_rows",
}


def _sizes() -> list[Column]:
    """Rows and open rows of a group."""
    return [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_open"), 1)).alias("o")]


def _as_counts(got: dict) -> dict:
    """Commit-record count columns from (rows, open rows) per label; missing is 0."""
    out = {}
    for label in TABLE_LABELS.values():
        n, o = got.get(label, (0, 0))
        out[label] = n
        if label in OPEN_LABELS:
            out[OPEN_LABELS[label]] = o
    return out
