"""Full loads and incremental merges over an ordered list of table specs.

``Export`` gives lazy access to one export directory: snapshots, change
windows and flattened rows. ``load_tables`` builds the rows a full load keeps
(and refuses); ``merge_tables`` stages one change window per table and merges
it under the table's policy, parents first, so that children can be checked
against merged parents.

Both flatten each table once: the rows are kept (written), and everything
after that reads the kept copy. How a step is kept is up to the caller, who
passes ``keep(rows, name)``; names are ``staged/<table>`` (flattened rows),
``broken/<table>`` (key values that break a rule), ``ruled/<table>`` (rows with
the rule they break, if many do), ``checked/<table>`` (the same for tables that
a load publishes; of a merge, at least the refused rows), ``moved/<table>`` (ids that are
stored under another key), ``maps/<name>`` and ``<table>`` (merge results). All rows carry the document that they came from.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.times import as_instant, ts_lit
from docferry.operators.flatten import DOCUMENT, content_lookup, flatten, typed
from docferry.operators.integrity import domain_violation, null_violation, with_rule
from docferry.operators.matching import split_by_partner, split_by_repeat, with_partner
from docferry.operators.merge import distinct_on, fail_on_id_clash, merge_with_actions, moved_ids
from docferry.session import new_work_dir
from docferry.sources.documents import latest_per_key, read_export, scan_for_run, scan_snapshot
from docferry.sources.store import COMPRESSION
from docferry.spec import BACKUP, CONTENT, UPLOAD, TableSpec

Keep = Callable[[DataFrame, str], DataFrame]
# Name under which a merge keeps the upload ids it discards.
DEDUPE_MAP = "maps/upload_dedupe"


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and continue from the copy.

    Cuts the lineage, so a table that several later steps read (a parent, a
    merge target) is computed once, and a lost executor re-reads it instead
    of recomputing the whole chain. Parquet (rather than ``checkpoint()``)
    lets later steps read only the columns they need, e.g. a parent's key.
    """
    path = new_work_dir(df.sparkSession, name.replace("/", "-"))
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Export:
    """Lazy access to the collections of one export directory."""

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None,
                 materialize=None):
        self.spark = spark
        self.source_dir = source_dir
        self.overrides = dict(overrides or {})
        self.materialize = materialize
        self._lookups: dict = {}
        self._lock = Lock()

    def docs(self, spec: TableSpec) -> DataFrame:
        """The collection's versions; ``overrides`` (for example a stream's micro-batch) take precedence."""
        if spec.name in self.overrides:
            return self.overrides[spec.name]
        return read_export(self.spark, self.source_dir, spec)

    def snapshot(self, spec: TableSpec, cutoff) -> DataFrame:
        return scan_snapshot(self.docs(spec), cutoff)

    def changes(self, spec: TableSpec, start, end) -> DataFrame:
        return scan_for_run(self.docs(spec), spec, start, end)

    def lookup(self, cutoff) -> DataFrame:
        """Content identifiers by content document, from the Content snapshot at ``cutoff``."""
        key = as_instant(cutoff)
        with self._lock:  # tables that need it may be computed at the same time
            if key not in self._lookups:
                lookup = content_lookup(self.snapshot(CONTENT, cutoff))
                self._lookups[key] = self.materialize(lookup) if self.materialize else lookup
            return self._lookups[key]

    def flatten_at(self, spec: TableSpec, cutoff, run_ts=None, track: bool = False) -> DataFrame:
        """Table rows of the snapshot at ``cutoff`` (``run_ts`` defaults to the cutoff)."""
        run_ts = cutoff if run_ts is None else run_ts
        lookup = self.lookup(cutoff) if spec.resolves_content else None
        return flatten(spec, scan_snapshot(self.docs(spec), cutoff, partial(typed, spec=spec)), run_ts, lookup, track)

    def flatten_window(self, spec: TableSpec, start, end, run_ts=None, track: bool = False) -> DataFrame:
        """Table rows of the documents changed in ``[start, end)`` (``run_ts`` defaults to ``end``)."""
        run_ts = end if run_ts is None else run_ts
        changes = scan_for_run(self.docs(spec), spec, start, end, partial(typed, spec=spec))
        return self.flatten_documents(spec, changes, end, run_ts, track, whole=start is None)

    def flatten_documents(self, spec: TableSpec, docs: DataFrame, cutoff, run_ts, track: bool = False,
                          whole: bool = False) -> DataFrame:
        """Table rows of some documents, whose content is looked up at ``cutoff``.

        Only the referenced content is ranked and converted, unless ``whole`` says that it is most of the collection.
        """
        if not spec.resolves_content:
            return flatten(spec, docs, run_ts, track=track)
        if whole:
            return flatten(spec, docs, run_ts, self.lookup(cutoff), track)
        wanted = docs.select(F.col("data_content_id").alias("ref_id")).where("ref_id is not null").distinct()
        referenced = with_partner(self.docs(CONTENT), "ref_id", wanted)
        latest = latest_per_key(referenced.where(F.col("ts") < ts_lit(cutoff)))
        return flatten(spec, docs, run_ts, content_lookup(latest), track)


def parents_first(specs, step: Callable) -> dict:
    """Results of ``step(spec, parents)`` by table name.

    Each table starts as soon as the tables it has enforced references to are done, and gets their results. Others run at
    the same time, so that small tables don't leave a cluster idle. ``specs`` must list parents before children.
    """
    running: dict = {}
    inherit = inheritable_thread_target(SparkSession.active())

    def run(spec: TableSpec):
        parents = {ref.parent for ref in spec.references if ref.enforced and ref.parent in running}
        return step(spec, {name: running[name].result() for name in parents})

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        for spec in specs:
            running[spec.name] = pool.submit(inherit(run), spec)
    return {name: task.result() for name, task in running.items()}


# ---- full load --------------------------------------------------------------------------------

@dataclass
class Loaded:
    """Candidates of a full load with the ``rule`` that refuses them, or null."""

    checked: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.checked.where("rule is null").drop("rule")

    @property
    def rejected(self) -> DataFrame:
        return self.checked.where("rule is not null")


def load_table(export: Export, spec: TableSpec, cutoff, run_ts, parents: dict[str, DataFrame], keep: Keep,
               publish: bool = True) -> Loaded:
    staged = keep(export.flatten_at(spec, cutoff, run_ts, track=True), f"staged/{spec.name}")
    checked = with_rule(staged, spec, parents=parents, keep=keep)
    return Loaded(keep(checked, f"checked/{spec.name}") if publish else checked)


def load_tables(export: Export, specs, cutoff, run_ts=None, keep: Keep = checkpointed, publish: bool = True) -> dict[str, Loaded]:
    """Rows a full load at ``cutoff`` keeps and refuses, each table after its parents.

    Without ``publish``, tables are read from their flattened rows and not written a second time.
    """

    def load(spec: TableSpec, parents: dict[str, Loaded]) -> Loaded:
        return load_table(export, spec, cutoff, run_ts, {name: loaded.rows for name, loaded in parents.items()}, keep, publish)

    return parents_first(specs, load)


def full_load_targets(export: Export, specs, cutoff, keep: Keep = checkpointed) -> dict[str, DataFrame]:
    """The rows a full load at ``cutoff`` keeps, per table."""
    return {name: loaded.rows for name, loaded in load_tables(export, specs, cutoff, keep=keep, publish=False).items()}


# ---- incremental merge ------------------------------------------------------------------------

def upload_batch_order():
    return [F.col("updated_at").desc(), F.col("id").desc()]


def upload_dedupe_map(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Upload ids a merge drops, mapped to the id the upload table keeps.

    Rows that break the not-null or label rules take no part. Per ``(user_id,
    source_cid)`` the batch survivor has the greatest ``updated_at``, then the
    greatest id. The kept id is the target's id for that key when the target
    has it, else the survivor's. One row per batch row whose id differs from
    the kept id.
    """
    batch = staged.where(~null_violation(UPLOAD) & ~domain_violation(UPLOAD))
    key = ["user_id", "source_cid"]
    existing = split_by_partner(target, key, batch)[0].select(*key, F.col("id").alias("_target_id"))
    # A row that is alone with its key, in the batch and in the target, is kept.
    several, single = split_by_repeat(batch, key)
    batch = several.unionByName(split_by_partner(single, key, existing)[0]).select("id", *key, "updated_at")
    survivors = distinct_on(batch, key, upload_batch_order()).select(*key, F.col("id").alias("_survivor"))
    joined = batch.select("id", *key).join(survivors, key).join(existing, key, "left")
    kept = F.coalesce(F.col("_target_id"), F.col("_survivor"))
    return joined.where(F.col("id") != kept).select(
        F.col("id").alias("discarded_id"), kept.alias("surviving_id"), *key
    )


def remap_uploads(backups: DataFrame, dedupe_map: DataFrame) -> DataFrame:
    """Point backups at surviving upload ids; other values are unchanged."""
    mapping = dedupe_map.select(F.col("discarded_id").alias("upload_id"), F.col("surviving_id").alias("_surviving"))
    return backups.join(mapping, "upload_id", "left").select(
        *[F.coalesce(F.col("_surviving"), F.col("upload_id")).alias(c) if c == "upload_id" else F.col(c) for c in backups.columns]
    )


def with_earlier_discards(current: DataFrame | None, earlier: DataFrame | None, uploads: DataFrame) -> DataFrame | None:
    """The dedupe map of a run, completed by those of earlier runs.

    The latest run that discarded an id decides. Ids that are upload rows by now need no map.
    """
    if earlier is None:
        return current
    if current is not None:
        earlier = earlier.join(current.select("discarded_id"), "discarded_id", "left_anti")
    latest = earlier.groupBy("discarded_id").agg(F.max_by("surviving_id", "run_id").alias("surviving_id"))
    latest = latest.join(uploads.select(F.col("id").alias("discarded_id")), "discarded_id", "left_anti")
    return latest if current is None else current.select("discarded_id", "surviving_id").unionByName(latest)


@dataclass
class Merged:
    """What one table's merge made of a change window.

    ``staged`` has the window's flattened rows, ``checked`` the same (backups
    pointed at surviving uploads) with the ``rule`` that refuses them, and
    ``delta`` what was merged: one accepted row per key.
    """

    spec: TableSpec
    with_actions: DataFrame
    delta: DataFrame
    checked: DataFrame
    staged: DataFrame

    @property
    def result(self) -> DataFrame:
        return self.with_actions.select(*self.spec.column_names)

    @property
    def rejected(self) -> DataFrame:
        return self.checked.where("rule is not null")


def one_per_key(accepted: DataFrame, spec: TableSpec) -> DataFrame:
    """One accepted row per key of the merge: the newest upload, the backup with the lowest id."""
    orders = {UPLOAD.name: upload_batch_order(), BACKUP.name: [F.col("id").asc()]}
    if spec.name not in orders:
        return accepted
    key = list(spec.merge.key)
    several, single = split_by_repeat(accepted, key)
    return single.unionByName(distinct_on(several, key, orders[spec.name]))


def merge_table(spec: TableSpec, target: DataFrame, staged: DataFrame, parents: dict[str, DataFrame], keep: Keep,
                dedupe_map: DataFrame | None = None, stored_ids: DataFrame | None = None) -> Merged:
    """Check and merge one table's staged rows. ``parents`` holds already merged tables.

    ``stored_ids`` has the rows whose ids inserted rows must not repeat, by default those of ``target``.
    """
    if spec.name == BACKUP.name and dedupe_map is not None:
        remapped = remap_uploads(staged, dedupe_map)
        checked = keep(with_rule(remapped, spec, [spec.primary_key], parents, keep), f"checked/{spec.name}")
    else:
        checked = with_rule(staged, spec, [spec.primary_key], parents, keep)
        keep(checked.where("rule is not null"), f"checked/{spec.name}")
    accepted = checked.where("rule is null").drop("rule")
    delta = one_per_key(accepted, spec)
    with_actions = merge_with_actions(target, delta, spec.merge, [*spec.column_names, DOCUMENT], accepted)
    if "id" in spec.column_names and spec.merge.key != ("id",):
        inserted = with_actions.where(F.col("merge_action") == "inserted")
        others = with_actions.where(F.col("merge_action") != "inserted")
        stored = target if stored_ids is None else stored_ids
        moved = keep(moved_ids(stored, accepted, list(spec.merge.key)), f"moved/{spec.name}")
        with_actions = others.unionByName(fail_on_id_clash(inserted, moved, "id", f"inserted {spec.name} repeats an existing id"))
    return Merged(spec, keep(with_actions, spec.name), delta, checked, staged)


def merge_tables(export: Export, targets: dict[str, DataFrame], specs, start, end, run_ts=None,
                 keep: Keep = checkpointed, earlier_discards: DataFrame | None = None) -> dict[str, Merged]:
    """Merge one change window into every table of ``specs``, each after its parents.

    ``earlier_discards`` are the dedupe maps of earlier runs, for backups of
    uploads that were discarded then. ``start`` may be a window start per table.
    """
    maps: dict[str, DataFrame] = {}

    def merge(spec: TableSpec, merged: dict[str, Merged]) -> Merged:
        begin = start[spec.name] if isinstance(start, dict) else start
        staged = keep(export.flatten_window(spec, begin, end, run_ts, track=True), f"staged/{spec.name}")
        parents = {name: m.result for name, m in merged.items()}
        discards = None
        if spec.name == UPLOAD.name:
            maps[DEDUPE_MAP] = keep(upload_dedupe_map(staged, targets[spec.name]), DEDUPE_MAP)
        elif spec.name == BACKUP.name:
            discards = with_earlier_discards(maps.get(DEDUPE_MAP), earlier_discards, parents[UPLOAD.name])
        return merge_table(spec, targets[spec.name], staged, parents, keep, discards)

    return parents_first(specs, merge)


def merge_parents(spec: TableSpec, all_specs) -> list[TableSpec]:
    """The tables a merge of ``spec`` needs merged first, in load order, ``spec`` last."""
    needed = {spec.name}
    changed = True
    while changed:
        changed = False
        for s in all_specs:
            if s.name in needed:
                for ref in s.references:
                    if ref.enforced and ref.parent not in needed:
                        needed.add(ref.parent)
                        changed = True
    return [s for s in all_specs if s.name in needed]
