"""The run store: one folder per attempt at a run, and an append-only ledger that publishes runs.

Layout under the store root::

    runs/run-<id>-<attempt>/staged/<table>/   flattened rows that the run read
    runs/run-<id>-<attempt>/broken/<table>/   key values that break a rule
    runs/run-<id>-<attempt>/ruled/<table>/    the flattened rows with the rule that refuses them, if many are refused
    runs/run-<id>-<attempt>/checked/<table>/  a load's rows with the rule that refuses them (``rule``), or null; a merge's refused rows
    runs/run-<id>-<attempt>/moved/<table>/    ids of changed rows that the table has under another key
    runs/run-<id>-<attempt>/<table>/          merged table; a full load's table is the unrefused rows of ``checked``
    runs/run-<id>-<attempt>/maps/<name>/      side outputs such as the upload dedupe map
    ledger/                                   one row per completed run (Parquet, append)

An attempt writes into a folder of its own and never overwrites anything. Its
ledger row names that folder and where each table lies in it, and is appended
last: tables of an attempt that stops before that are never found, and the
next attempt repeats the run. A run may cover some of the tables; each table
goes on from the last run that covered it. One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docferry.functions.times import as_instant, from_micros
from docferry.operators.flatten import DOCUMENT
from docferry.spec import MAIN_TABLES, TableSpec, spec_for

RUN_COLUMNS = (
    "id bigint, cid string, duration bigint, dump_started_at timestamp, dump_ended_at timestamp, inserted_at timestamp"
)
# Beside the columns of a run history: the run's folder and its tables as paths within, null for runs made elsewhere;
# where each table's window started, if not at ``dump_started_at``; and the run that this row takes back.
LEDGER_SCHEMA = (
    f"{RUN_COLUMNS}, folder string, tables map<string,string>, starts map<string,timestamp>, undone bigint"
)
# Steps are written once and read a few times; files are a third smaller than with Parquet's default.
COMPRESSION = "zstd"
RUN_COLUMN_NAMES = [column.split()[0] for column in RUN_COLUMNS.split(", ")]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (not the driver's local disk)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def new_run_dir(self, run_id: int) -> str:
        """A fresh folder for one attempt at a run."""
        return f"{self.root}/runs/run-{run_id}-{uuid.uuid4().hex[:12]}"

    def keeper(self, run_dir: str):
        """A function that writes the rows of a step under a name in the run's folder and returns the written copy."""

        def keep(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("errorifexists").parquet(f"{run_dir}/{name}", compression=COMPRESSION)
            return self.spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

        return keep

    # ---- tables --------------------------------------------------------------------------------

    def runs(self) -> list[Row]:
        """The runs in force, the latest first, without those taken back. Times are microseconds since 1970."""
        micros = F.transform_values("starts", lambda _, at: F.unix_micros(at))
        runs = self.read_ledger().select(
            "id", "folder", "tables", "undone", micros.alias("starts"), F.unix_micros("dump_started_at").alias("start_us"),
            F.unix_micros("dump_ended_at").alias("end_us"),
        )
        rows = runs.orderBy(F.desc("id")).collect()  # one per run
        undone = {row["undone"] for row in rows}
        return [row for row in rows if row["undone"] is None and row["id"] not in undone]

    def runs_of(self, table: str, runs: list[Row] | None = None) -> list[Row]:
        """The runs that cover a table, the latest first; ``runs`` saves reading the ledger again.

        Runs from an earlier history cover the main tables; this store has no folder of theirs.
        """
        is_main = table in {spec.name for spec in MAIN_TABLES}
        return [run for run in (self.runs() if runs is None else runs)
                if (is_main if run["tables"] is None else table in run["tables"])]

    def path_of(self, run: Row, name: str) -> str:
        return f"{self.root}/{run['folder']}/{run['tables'][name]}"

    def tracked(self, specs) -> dict[str, DataFrame | None]:
        """The rows of tables as :meth:`current` gives them, with the ``document`` each was inserted from."""
        runs, tables = self.runs(), {}
        for spec in specs:
            last = next((run for run in self.runs_of(spec.name, runs) if run["folder"]), None)
            if last is None:
                tables[spec.name] = None
                continue
            rows = self.spark.read.parquet(self.path_of(last, spec.name))
            if "rule" in rows.columns:
                rows = rows.where("rule is null")
            tables[spec.name] = rows.select(*spec.column_names, DOCUMENT)
        return tables

    def current(self, table: TableSpec | str) -> DataFrame | None:
        """The rows of a table as the last run that covers it left them, or None before the first."""
        spec = spec_for(table) if isinstance(table, str) else table
        rows = self.tracked([spec])[spec.name]
        return None if rows is None else rows.drop(DOCUMENT)

    def covered_until(self, table: str, runs: list[Row] | None = None) -> datetime | None:
        """End of the last run that covers a table: the start of its next window."""
        runs = self.runs_of(table, runs)
        return from_micros(runs[0]["end_us"]) if runs else None

    def roll_back(self, run: Row, cutoff) -> None:
        """Take a run back: its tables, its window and the ids it discarded count no more. ``cutoff`` is its start."""
        self.append_ledger(self.next_run_id(), f"undo-{run['id']}", 0, cutoff, cutoff, None, {}, undone=run["id"])

    def dedupe_maps(self, name: str) -> DataFrame | None:
        """Upload ids that earlier runs discarded, with the run (``run_id``), or None."""
        paths = [self.path_of(run, name) for run in self.runs_of(name)]
        return self.spark.read.parquet(*paths) if paths else None

    # ---- ledger --------------------------------------------------------------------------------

    def read_ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def next_run_id(self) -> int:
        """Greatest ledger id plus one (1 for an empty ledger). Reads one aggregate row."""
        return int(self.read_ledger().agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1

    def seed_ledger(self, runs: DataFrame) -> None:
        """Start the ledger from an existing run history, once."""
        if not path_exists(self.spark, self.ledger_path):
            runs.select(*RUN_COLUMN_NAMES).write.mode("errorifexists").parquet(self.ledger_path)

    def append_ledger(self, run_id: int, cid: str, duration_ms: int, start, end, run_dir: str | None,
                      tables: dict[str, str], starts: dict | None = None, undone: int | None = None) -> DataFrame:
        """Append one run (the publish step) and return its row. ``tables`` maps names to paths in ``run_dir``."""
        row = [(
            int(run_id), cid, int(max(duration_ms, 0)), as_instant(start), as_instant(end),
            datetime.now(timezone.utc), run_dir and run_dir.removeprefix(f"{self.root}/"), tables,
            starts and {name: as_instant(at) for name, at in starts.items()}, undone,
        )]
        df = self.spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1)
        df.write.mode("append").parquet(self.ledger_path)
        return df.select(*RUN_COLUMN_NAMES)


class Stopwatch:
    def __init__(self):
        self.started = time.monotonic()

    def millis(self) -> int:
        return int((time.monotonic() - self.started) * 1000)
