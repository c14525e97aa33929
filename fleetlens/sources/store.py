"""The position store: history, refused messages and route averages that change together.

Every load is first written as a part of its own, which no reader knows yet.  Then one small
file in ``log/`` commits it: it names all parts of the store, the batches that count in each, and
the summary of the route averages over exactly these.  Readers take the newest such file, so they
see a batch with all it brings or not at all, whatever order batches arrive in.

* A batch is a source (who loads) and a number.  It counts once; loading it again adds nothing,
  and replacing it exchanges its old rows, refusals and share of the averages in one step.
* The averages are the first summary plus the per-route sums of all batches that count.  They
  are kept ready, so reading them costs the same however long the history is.
* Small parts are merged from time to time by :meth:`IngestStore.compact`.  Readers switch from
  the old files to the new ones with the log, too.

Folders: ``reports/`` (by part, ``refused`` and event date), ``totals/``, ``summaries/``, ``log/``, ``readers/``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.places import place_order
from fleetlens.operators.summary import batch_totals, merge_totals
from fleetlens.schemas import POSITION_COLUMNS, POSITIONS, ROUTE_SUMMARY, SUMMARY_COLUMNS
from fleetlens.sources import files
from fleetlens.sources.history import with_event_date

_BATCH = [T.StructField("source", T.StringType()), T.StructField("batch", T.LongType())]
_REPORTS = T.StructType([*POSITIONS, T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType()),
                         T.StructField("received_at", T.TimestampType()), *_BATCH, T.StructField("part", T.StringType()),
                         T.StructField("refused", T.BooleanType()), T.StructField("event_date", T.DateType())])
_TOTALS = T.StructType([*_BATCH, T.StructField("route_number", T.StringType()), T.StructField("b_total", T.DoubleType()),
                        T.StructField("b_count", T.LongType()), T.StructField("part", T.StringType())])

#: Parts whose files are smaller than this on average are merged.
SMALL_FILE_BYTES = 64 << 20

Batches = set[tuple[str, int]]


def _runs(batches: Batches) -> list[list]:
    """Batches as runs of consecutive numbers: source, first, last."""
    runs: list[list] = []
    for source, number in sorted(batches):
        if runs and runs[-1][0] == source and runs[-1][2] == number - 1:
            runs[-1][2] = number
        else:
            runs.append([source, number, number])
    return runs


def _batches(runs: list[list]) -> Batches:
    return {(source, number) for source, first, last in runs for number in range(first, last + 1)}


class State:
    """One version of the store: its parts, and which of the batches that each holds count."""

    def __init__(self, version: int = 0, log: dict | None = None):
        log = log or {"base": None, "summary": None, "parts": {}, "added": []}
        self.version, self.base, self.summary = version, log["base"], log["summary"]
        self.added: Batches = _batches(log["added"])
        self.holds = {name: _batches(part["holds"]) for name, part in log["parts"].items()}
        self.live = {name: _batches(part["live"]) for name, part in log["parts"].items()}
        self.packed = {name for name, part in log["parts"].items() if part["packed"]}

    def as_log(self) -> dict:
        return {"base": self.base, "summary": self.summary, "added": _runs(self.added),
                "parts": {name: {"holds": _runs(self.holds[name]), "live": _runs(live), "packed": name in self.packed}
                          for name, live in self.live.items() if live}}

    def batches(self) -> Batches:
        return set().union(*self.live.values())

    def names(self) -> set[str]:
        return {name for name, live in self.live.items() if live}

    def counts(self) -> Column:
        """Whether a row of the store's files belongs to a batch that counts."""
        partial = {name: _runs(live) for name, live in self.live.items() if live and live != self.holds[name]}
        rows = [(F.col("part") == name) & (F.col("source") == source) & F.col("batch").between(first, last)
                for name, runs in partial.items() for source, first, last in runs]
        return reduce(Column.__or__, rows, ~F.col("part").isin(list(partial))) if partial else F.lit(True)


class IngestStore:
    """A position store below one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._made: set[str] = set()    # folders that this object wrote, and may remove

    # reading

    def _state(self, spark: SparkSession, version: int | None = None) -> State:
        if version is None:
            version = max((int(name[:-5]) for name in files.names(spark, f"{self.root}/log") if name.endswith(".json")), default=0)
        return State(version, json.loads(files.read_text(spark, self._log(version)))) if version else State()

    def _log(self, version: int) -> str:
        return f"{self.root}/log/{version:012d}.json"

    def _read(self, spark: SparkSession, table: str, schema: T.StructType, state: State) -> DataFrame:
        paths = [f"{self.root}/{table}/part={name}" for name in sorted(state.names())]
        paths = [path for path in paths if files.exists(spark, path)]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return rows.where(state.counts())

    def _summary(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(ROUTE_SUMMARY).parquet(f"{self.root}/summaries/{name}")

    def version(self, spark: SparkSession) -> int:
        return self._state(spark).version

    def committed(self, spark: SparkSession, source: str) -> set[int]:
        """The numbers of the batches that count."""
        return {number for name, number in self._state(spark).batches() if name == source}

    def positions(self, spark: SparkSession, batch_id: int | None = None, version: int | None = None) -> DataFrame:
        """Accepted reports of all batches that count, or of those numbered ``batch_id``: the seven columns,
        ``event_date``, ``source`` and ``batch``."""
        rows = self._read(spark, "reports", _REPORTS, self._state(spark, version)).where(~F.col("refused"))
        if batch_id is not None:
            rows = rows.where(F.col("batch") == int(batch_id))
        return rows.select(*POSITION_COLUMNS, "event_date", "source", "batch")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Refused messages with their reason."""
        return (self._read(spark, "reports", _REPORTS, self._state(spark)).where("refused")
                .select("id", "payload", "reason", "received_at", "source", "batch"))

    def summary_latest(self, spark: SparkSession, initial: DataFrame | None = None) -> DataFrame:
        """The route averages over all batches that count, or ``initial`` while the store is empty."""
        state = self._state(spark)
        if state.summary:
            return self._summary(spark, state.summary)
        if initial is None:
            raise FileNotFoundError(f"no batch under {self.root}")
        return initial.select(*SUMMARY_COLUMNS)

    def summaries_after(self, spark: SparkSession, source: str) -> list[tuple[int, int, str]]:
        """For every commit that added or replaced batches of ``source``: the version, the newest of them and its summary's folder."""
        found = []
        for version in range(1, self._state(spark).version + 1):
            state = self._state(spark, version)
            numbers = [number for name, number in state.added if name == source]
            if numbers:
                found.append((version, max(numbers), f"{self.root}/summaries/{state.summary}"))
        return found

    def route_counts(self, spark: SparkSession, versions: list[tuple[int, int]]) -> DataFrame:
        """``label, route_number, stored_reports``: how many reports each route had in given versions (version, label).

        The files are read once for all versions.
        """
        states = [(label, self._state(spark, version)) for version, label in versions]
        every = State()
        for _, state in states:
            every.holds |= state.holds
            every.live |= {name: state.holds[name] for name in state.names()}
        counts = (self._read(spark, "reports", _REPORTS, every).where(~F.col("refused"))
                  .groupBy("part", "source", "batch", "route_number").agg(F.count(F.lit(1)).alias("reports")))
        counted = [(label, name, *batch) for label, state in states for name in state.names() for batch in state.live[name]]
        counted = spark.createDataFrame(counted, "label long, part string, source string, batch long")
        return (counts.join(counted, ["part", "source", "batch"]).groupBy("label", "route_number")
                .agg(F.sum("reports").alias("stored_reports")))

    @contextmanager
    def reading(self, spark: SparkSession) -> Iterator[int]:
        """A version of the store whose files stay until the block ends, for all processes."""
        path = f"{self.root}/readers/{uuid.uuid4().hex}.json"
        version = self.version(spark)
        files.write_new(spark, path, str(version))
        try:
            yield version
        finally:
            files.remove(spark, path)

    # writing

    def _new(self, *tables: str) -> str:
        name = f"p{uuid.uuid4().hex}"
        self._made.update(f"{table}/part={name}" for table in tables)
        return name

    def _write_totals(self, positions: DataFrame, name: str) -> None:
        totals = batch_totals(positions, "source", "batch")
        totals.coalesce(1).write.parquet(f"{self.root}/totals/part={name}")

    def stage(self, judged: DataFrame, source: str) -> str:
        """Write judged messages (``plans.ingest.judged``, with a column ``batch``) as a part that no reader sees yet."""
        name = self._new("reports", "totals")
        refused = F.col("reason").isNotNull()
        rows = (with_event_date(judged).withColumns({"refused": refused, "source": F.lit(source), "batch": F.col("batch").cast("long"),
                                                     "received_at": F.when(refused, F.col("received_at"))})
                .withColumn("event_date", F.when(~F.col("refused"), F.col("event_date"))))
        self._write_reports(rows, name)
        written = (judged.sparkSession.read.schema(_REPORTS).option("basePath", f"{self.root}/reports")
                   .parquet(f"{self.root}/reports/part={name}"))
        self._write_totals(written.where(~F.col("refused")), name)
        return name

    def _write_reports(self, rows: DataFrame, name: str) -> None:
        (rows.select(*[f.name for f in _REPORTS if f.name != "part"])
         .sortWithinPartitions("refused", "event_date", place_order(F.col("latitude"), F.col("longitude")))
         .write.partitionBy("refused", "event_date").parquet(f"{self.root}/reports/part={name}"))

    def stage_totals(self, positions: DataFrame, source: str, number: int) -> str:
        """A part that only counts in the averages: its reports are stored elsewhere."""
        name = self._new("totals")
        self._write_totals(positions.withColumns({"source": F.lit(source), "batch": F.lit(int(number)).cast("long")}), name)
        return name

    def _keep_summary(self, summary: DataFrame) -> str:
        name = uuid.uuid4().hex
        self._made.add(f"summaries/{name}")
        summary.select(*SUMMARY_COLUMNS).coalesce(1).write.parquet(f"{self.root}/summaries/{name}")
        return name

    def _publish(self, spark: SparkSession, state: State) -> bool:
        """Make ``state`` the next version; False if another writer was first."""
        return files.write_new(spark, self._log(state.version + 1), json.dumps(state.as_log()))

    def commit(self, part: str, source: str, numbers: Iterable[int], initial_summary: DataFrame,
               holds: Iterable[int] | None = None, replace: bool = False) -> bool:
        """Let batches of a staged part count; False if none is new.

        ``holds`` names all batches of the part, if more than ``numbers``; the others may follow later.  With
        ``replace`` the batches take the place of earlier ones of the same number; otherwise those stay.
        """
        spark = initial_summary.sparkSession
        while True:
            state = self._state(spark)
            known = state.batches()
            new = {(source, int(n)) for n in numbers}
            new = new if replace else new - known
            if not new:
                return False
            state.base = state.base or self._keep_summary(initial_summary)
            state.live = {name: live - new for name, live in state.live.items()}
            state.holds[part] = {(source, int(n)) for n in (numbers if holds is None else holds)}
            state.live[part] = state.live.get(part, set()) | new
            state.added = new
            if new & known:
                before, added = state.base, self._read(spark, "totals", _TOTALS, state)
            else:
                only = State()
                only.holds, only.live = {part: state.holds[part]}, {part: new}
                before, added = state.summary or state.base, self._read(spark, "totals", _TOTALS, only)
            sums = added.groupBy("route_number").agg(F.sum("b_total").alias("b_total"), F.sum("b_count").alias("b_count"))
            state.summary = self._keep_summary(merge_totals(self._summary(spark, before), sums))
            if self._publish(spark, state):
                return True

    def rebuild_summary(self, elsewhere: DataFrame, source: str) -> None:
        """Count the averages anew from all stored reports and from those kept ``elsewhere``.

        The first summary, and batches of ``source`` that brought only totals of the reports ``elsewhere``, are forgotten.
        """
        spark = elsewhere.sparkSession
        nothing = spark.createDataFrame([], ROUTE_SUMMARY)
        while True:
            state = self._state(spark)
            forgotten = {name for name in state.names() if not files.exists(spark, f"{self.root}/reports/part={name}")}
            for name in forgotten:
                state.live[name] = {b for b in state.live[name] if b[0] != source}
            state.base = self._keep_summary(merge_totals(nothing, batch_totals(elsewhere)))
            stored = self._read(spark, "reports", _REPORTS, state).where(~F.col("refused"))
            state.summary = self._keep_summary(merge_totals(self._summary(spark, state.base), batch_totals(stored)))
            state.added = set()
            if self._publish(spark, state):
                return

    def compact(self, spark: SparkSession, small: int = SMALL_FILE_BYTES) -> bool:
        """Merge parts of small files into one, with few files per event date; False if there is nothing to merge.

        Rows that no longer count are left out.  Until the last step readers keep the old files; if it is never
        reached, nothing has changed.
        """
        while True:
            state = self._state(spark)
            chosen = {name for name in state.names() if files.exists(spark, f"{self.root}/reports/part={name}")
                      and files.average_size(spark, f"{self.root}/reports/part={name}") < small}
            if not chosen - state.packed:
                return False
            old = State()
            old.holds, old.live = ({n: x[n] for n in chosen} for x in (state.holds, state.live))
            name = self._new("reports", "totals")
            rows = self._read(spark, "reports", _REPORTS, old).hint("rebalance", "refused", "event_date")
            self._write_reports(rows, name)
            self._read(spark, "totals", _TOTALS, old).drop("part").coalesce(1).write.parquet(f"{self.root}/totals/part={name}")
            state.live = {n: live for n, live in state.live.items() if n not in chosen}
            state.holds[name] = state.live[name] = set().union(*old.live.values())
            state.packed, state.added = state.packed | {name}, set()
            if self._publish(spark, state):
                return True

    def expire(self, spark: SparkSession) -> int:
        """Remove files that neither the newest version nor a reader uses; returns how many folders went.

        Only folders that this object wrote are removed.  A reader is safe inside :meth:`reading`.
        """
        newest = self._state(spark)
        held = {int(files.read_text(spark, f"{self.root}/readers/{name}")) for name in files.names(spark, f"{self.root}/readers")
                if name.endswith(".json")}
        used = {newest.base, newest.summary}
        for state in [newest, *(self._state(spark, version) for version in held)]:
            used |= {state.base, state.summary} | state.names()
        unused = {folder for folder in self._made if folder.split("/")[1].removeprefix("part=") not in used}
        for folder in unused:
            files.remove(spark, f"{self.root}/{folder}")
        self._made -= unused
        return len(unused)

