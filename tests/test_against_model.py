"""Loads, merges, rules and repairs on the odd data, compared with the same done row by row in Python."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from docferry.functions.cid import canonical_cid
from docferry.plans import checks, history, identifiers, jobs, merge_checks, missing, reports, retrofit, tables, usage
from docferry.sources.documents import scan_snapshot
from docferry.sources.store import RunStore
from docferry.spec import ALL_TABLES, MAIN_TABLES, REQUEST_TABLES, spec_for
from tests.compare import data_dir
from tests.model import EXPORTS, KEY, MAIN, REQUESTS, Migration, key_of

S, W, END = datetime(2021, 10, 1), datetime(2021, 11, 1), datetime(2021, 12, 1)


@pytest.fixture(scope="module")
def model():
    return Migration(data_dir("odd"))


@pytest.fixture(scope="module")
def loaded(model):
    return {**model.load(MAIN, S)[0], **model.load(REQUESTS, S)[0]}


@pytest.fixture(scope="module")
def merged(model, loaded):
    return model.merge([*MAIN, *REQUESTS], loaded, S, W)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Both layers loaded and merged through the window, in one store."""
    root = str(tmp_path_factory.mktemp("store"))
    reports = [jobs.migrate_incremental(spark, data_dir("odd"), store_root=root, specs=layer) for layer in (MAIN_TABLES, REQUEST_TABLES)]
    return RunStore(spark, root), {r.table_name: r for report in reports for r in report.collect()}


def rows_of(df, names=None):
    return Counter(tuple(r[c] for c in names or df.columns) for r in df.collect())


def plain(rows, columns):
    return Counter(tuple(row[c] for c in columns) for row in rows)


@pytest.mark.parametrize("table", EXPORTS)
def test_flattened_rows(spark, model, table):
    names = spec_for(table).column_names
    flat = tables.flatten_table(spark, data_dir("odd"), table)
    assert flat.columns == names and rows_of(flat) == plain(model.rows(table, S), names)


@pytest.mark.parametrize("table", EXPORTS)
def test_merged_tables(store, merged, table):
    rows, reports = store
    after, _, counts, _, _ = merged
    names = spec_for(table).column_names
    assert rows_of(rows.current(table)) == plain(after[table], names)
    report = reports[table]
    assert (report.inserted, report.applied, report.kept) == tuple(counts[table][a] for a in ("inserted", "applied", "kept"))
    assert (report.delta_rows, report.final_rows) == (counts[table].total(), len(after[table]))


def test_merging_one_table_equals_the_run(spark, merged):
    jobs_of = {
        "user": tables.merge_users, "content": tables.merge_content, "pin_location": tables.merge_pin_locations,
        "auth_key": tables.merge_auth_keys, "pin": tables.merge_pins, "pin_request": tables.merge_pin_requests,
        "pin_sync_request": tables.merge_pin_sync_requests, "upload": tables.merge_uploads, "backup": tables.merge_backups,
    }
    for table, job in jobs_of.items():
        assert rows_of(job(spark, data_dir("odd"))) == plain(merged[0][table], spec_for(table).column_names), table


def test_full_load_report_and_counts(spark, model, loaded):
    src = data_dir("odd")
    report = [*jobs.migrate_full(spark, src).collect(), *jobs.migrate_full_pin_requests(spark, src).collect()]
    assert {r.table_name: (r.loaded, r.rejected) for r in report} == {
        t: (len(rows), len(model.rows(t, S)) - len(rows)) for t, rows in loaded.items()
    }
    cutoff = datetime(2021, 9, 15)
    before = {t: [r for r in rows if r.get("updated_at", r.get("inserted_at", datetime.min)) < cutoff] for t, rows in loaded.items()}
    assert dict(map(tuple, reports.count_all_tables(spark, src).collect())) == {t: len(rows) for t, rows in before.items()}
    assert dict(map(tuple, reports.count_as_of(spark, src).collect())) == {t: len(before[t]) for t in ("user", "content", "upload", "pin")}
    assert reports.sum_as_of(spark, src).first()["total"] == sum(r["dag_size"] for r in before["content"])


def test_discarded_uploads_and_remapped_backups(spark, model, merged):
    src, discards = data_dir("odd"), merged[4]
    assert discards
    assert {r.discarded_id: r.surviving_id for r in retrofit.upload_dedupe_map(spark, src).collect()} == discards
    backups = [row | {"upload_id": discards.get(row["upload_id"], row["upload_id"])} for row in model.rows("backup", W, S)]
    names = spec_for("backup").column_names
    assert rows_of(retrofit.remap_backup_uploads(spark, src)) == plain(backups, names)


def test_refused_upload_changes(spark, loaded, merged):
    stored = {key_of("upload", r): r["updated_at"] for r in loaded["upload"]}
    stale = Counter(
        (*key, row["id"], row["updated_at"], stored[key]) for key, row in merged[3]["upload"].items()
        if key in stored and stored[key] >= row["updated_at"]
    )
    assert rows_of(reports.stale_upload_changes(spark, data_dir("odd"))) == stale


def test_integrity_checks(spark, model):
    src, flat = data_dir("odd"), {t: model.rows(t, S) for t in EXPORTS}
    nulls, repeated, labels, orphans, refused = {}, {}, Counter(), Counter(), Counter()
    for spec in ALL_TABLES:
        t, rows = spec.name, flat[spec.name]
        keys = dict.fromkeys([("cid",) if t == "content" else ("id",), KEY.get(t, ("id",))])
        nulls.update({(t, c): sum(r[c] is None for r in rows) for c in spec.required})
        for key in keys:
            count = Counter(tuple(r[c] for c in key) for r in rows if all(r[c] is not None for c in key))
            repeated.update({(t, ",".join(key), "|".join(map(str, v))): n for v, n in count.items() if n > 1})
        for column, allowed in spec.labels:
            labels.update((t, r["id"], column, r[column]) for r in rows if r[column] is not None and r[column] not in allowed)
        for ref in spec.references:
            held = {p[ref.parent_column] for p in flat[ref.parent]}
            orphans.update((t, r["id"], ref.column, str(r[ref.column])) for r in rows if r[ref.column] is not None and r[ref.column] not in held)
        rules, key = model.rules(t, rows, keys, None), "cid" if t == "content" else "id"
        refused.update((t, None if r[key] is None else str(r[key]), rules[r["_doc"]]) for r in rows if rules[r["_doc"]])
    assert {(r.table_name, r.column_name): r.nulls for r in checks.check_not_null(spark, src).collect()} == nulls
    assert {(r.table_name, r.key_name, r.key_value): r.rows for r in checks.check_unique(spark, src).collect()} == repeated
    assert rows_of(checks.check_domains(spark, src)) == labels and labels
    assert rows_of(checks.check_foreign_keys(spark, src)) == orphans and orphans
    assert rows_of(checks.quarantine_invalid_rows(spark, src)) == refused and refused


def unowned(model, loaded, merged, refused_at_load):
    """Documents without a row, with the reason."""
    after, refused, *_ = merged
    out = {}
    for table in MAIN:
        owners = {row["_doc"] for row in after[table]}
        for ref, doc in model.latest(table, W).items():
            if int(ref) not in owners:
                rules = refused[table] if doc["ts"] >= S else refused_at_load[table]
                out[table, int(ref)] = rules[int(ref)] or "duplicate"
    return out


def test_missing_rows_and_their_repair(spark, model, loaded, merged, tmp_path):
    reasons = unowned(model, loaded, merged, model.load(MAIN, S)[1])
    found = missing.explain_missing_rows(spark, data_dir("odd"), store_root=str(tmp_path)).collect()
    assert len(found) == len(reasons) and {(r.table_name, r.document): r.reason for r in found} == reasons
    assert {"not_null", "domain", "repeated_key", "missing_parent", "duplicate"} <= set(reasons.values())

    tables_now, outcomes = {t: list(rows) for t, rows in merged[0].items()}, {}
    for table in MAIN:
        rows = [row for row in model.rows(table, W) if (table, row["_doc"]) in reasons]
        if table == "backup":
            ids, uploads = {u["id"] for u in tables_now["upload"]}, {u["id"]: u for u in model.rows("upload", W)}
            holder = {key_of("upload", u): u["id"] for u in tables_now["upload"]}
            for row in rows:
                if row["upload_id"] not in ids and row["upload_id"] in uploads:
                    row["upload_id"] = holder.get(key_of("upload", uploads[row["upload_id"]]), row["upload_id"])
        rules = model.rules(table, rows, [], tables_now)
        held = {key_of(table, row) for row in tables_now[table]}
        best = (lambda r: r["id"]) if table == "backup" else lambda r: (-(r.get("updated_at", S) - S).total_seconds(), -r["_doc"])
        for row in sorted(rows, key=best):
            outcome = "refused" if rules[row["_doc"]] else "duplicate" if key_of(table, row) in held else "added"
            outcomes[table, row["_doc"]] = outcome
            if outcome == "added":
                held.add(key_of(table, row))
                tables_now[table].append(row)
    store = RunStore(spark, str(tmp_path))
    repaired = missing.repair(store, data_dir("odd")).collect()
    assert {(r.table_name, r.document): r.outcome for r in repaired} == outcomes and len(repaired) == len(outcomes)
    assert {"added", "refused", "duplicate"} == set(outcomes.values())
    for table in MAIN:
        assert rows_of(store.current(table)) == plain(tables_now[table], spec_for(table).column_names)
    again = missing.repair(store, data_dir("odd"))
    assert again.where("outcome = 'added'").count() == 0


def test_stored_content_keys_collide_across_spellings(spark, model, loaded, merged):
    stored = {row["cid"]: row["_doc"] for row in loaded["content"]}
    incoming = [row for row in model.rows("content", W, S) if merged[1]["content"][row["_doc"]] != "not_null"]
    expected = Counter(
        (row["_doc"], stored[row["cid"]], row["cid"], not merged[1]["content"][row["_doc"]])
        for row in incoming if stored.get(row["cid"], row["_doc"]) != row["_doc"]
    )
    assert rows_of(merge_checks.content_key_collisions_after_merge(spark, data_dir("odd"))) == expected and expected


def test_counts_by_day(spark, model, merged):
    since, expected = datetime(2021, 9, 1), {}
    names = {"users": "user", "cids": "content", "uploads": "upload", "pins": "pin"}
    for name, table in names.items():
        source = Counter(r["inserted_at"].date() for r in model.rows(table, W) if r["inserted_at"] and since <= r["inserted_at"] < W)
        target = Counter(r["inserted_at"].date() for r in merged[0][table] if since <= r["inserted_at"] < W)
        for n in range((W - since).days):
            day = date(2021, 9, 1) + timedelta(n)
            expected[day, name] = (source[day], target[day], source[day] - target[day])
    found = merge_checks.reconcile_by_day(spark, data_dir("odd")).collect()
    assert {(r.day, r.name): (r.source, r.target, r.difference) for r in found} == expected and len(found) == len(expected)


def test_second_merge_changes_nothing(spark, merged):
    for r in merge_checks.merge_replay(spark, data_dir("odd")).collect():
        assert r.inserted == r.changed_rows == 0 and r.final_rows == len(merged[0][r.table_name])
        assert r.delta_rows == merged[2][r.table_name].total()
        only_inserts = r.table_name in ("upload", "backup", "pin_sync_request")
        assert (r.applied, r.kept) == ((0, r.delta_rows) if only_inserts else (r.delta_rows, 0))


def test_rollback_restores_the_tables_before(spark, loaded, merged, tmp_path):
    src, root = data_dir("odd"), str(tmp_path)
    report = {r.table_name: r for r in missing.roll_back_migration(spark, src, store_root=root).collect()}
    store = RunStore(spark, root)
    for table in MAIN:
        names = spec_for(table).column_names
        assert rows_of(store.current(table)) == plain(loaded[table], names)
        old, new = ({key_of(table, r): [r[c] for c in names] for r in rows[table]} for rows in (loaded, merged[0]))
        assert report[table].removed == len(new.keys() - old.keys()) and report[table].rows == len(old)
        assert report[table].restored == sum(new[key] != row for key, row in old.items())
    again = {r.table_name: (r.inserted, r.applied, r.kept) for r in jobs.migrate_incremental(spark, src, store_root=root).collect()}
    assert again == {t: tuple(merged[2][t][a] for a in ("inserted", "applied", "kept")) for t in MAIN}


def test_each_table_goes_on_from_its_own_last_run(spark, model):
    found = {r.table_name: r for r in jobs.catch_up_all_tables(spark, data_dir("odd")).collect()}
    for layer, start in ((MAIN, S), (REQUESTS, W)):
        _, _, counts, _, _ = model.merge(layer, model.load(layer, start)[0], start, END)
        for table in layer:
            r = found[table]
            assert (r.window_start, r.window_end) == (start, END)
            assert (r.inserted, r.applied, r.kept) == tuple(counts[table][a] for a in ("inserted", "applied", "kept")), table


def test_missed_changes(spark, model):
    day = lambda month, n: datetime(2021, month, n)
    windows = [(1, None, day(6, 1)), (2, day(6, 1), day(7, 1)), (3, day(7, 10), day(8, 1)), (4, day(7, 20), day(7, 25)),
               (5, day(7, 10), day(8, 1)), (6, day(9, 1), day(10, 1))]
    ledger = spark.createDataFrame(windows, "id long, dump_started_at timestamp, dump_ended_at timestamp")
    taken = lambda ts: any((not start or start <= ts) and ts < end for _, start, end in windows)
    expected = Counter()
    for table in ("user", "content", "auth_key", "pin", "upload", "backup"):
        earlier = {}
        for doc in model.docs[table]:
            if doc["ts"] < day(10, 1):
                earlier.setdefault(doc["ref_id"], set()).add(doc["ts"])
        for ref, times in earlier.items():
            if not taken(max(times)):
                state = "stale" if any(map(taken, times)) else "absent"
                expected[spec_for(table).collection, int(ref), max(times), state] += 1
    assert rows_of(missing.missed_changes(spark, data_dir("odd"), ledger=ledger)) == expected
    assert {state for *_, state in expected} == {"stale", "absent"}
    assert missing.missed_changes(spark, data_dir("odd"), ledger=ledger.limit(0)).count() == 0


def test_storage_by_user(spark, merged):
    after, sizes = merged[0], {row["cid"]: row["dag_size"] or 0 for row in merged[0]["content"]}
    expected = {}
    for user in after["user"]:
        own = [u["content_cid"] for u in after["upload"] if u["user_id"] == user["id"] and u["deleted_at"] is None]
        expected[user["id"]] = (len(own), len(set(own)), sum(sizes[c] for c in set(own)), sum(not sizes[c] for c in set(own)))
    found = usage.storage_by_user(spark, data_dir("odd"))
    assert {r.user_id: (r.uploads, r.contents, int(r.total_size), r.unsized) for r in found.collect()} == expected
    assert dict(found.dtypes)["total_size"] == "decimal(38,0)"


def test_unpinned_content(spark, merged):
    after, expected = merged[0], {}
    backed = {b["upload_id"] for b in after["backup"]}
    asked = {r["content_cid"] for r in after["pin_request"]}
    for content in after["content"]:
        uploads = [u for u in after["upload"] if u["content_cid"] == content["cid"]]
        live = [u for u in uploads if u["deleted_at"] is None]
        pins = [p for p in after["pin"] if p["content_cid"] == content["cid"]]
        if live and not any(p["status"] == "Pinned" for p in pins):
            waiting = {p["pin_location_id"] for p in pins if p["status"] in ("PinQueued", "Pinning")}
            expected[content["cid"]] = (content["dag_size"], len(live), len({u["user_id"] for u in live}), len(waiting),
                                        content["cid"] in asked, any(u["id"] in backed for u in uploads))
    assert {r[0]: tuple(r)[1:] for r in usage.unpinned_content(spark, data_dir("odd")).collect()} == expected and expected


def test_history_of_documents(spark, model, tmp_path):
    expected, names = Counter(), {spec.name: spec.collection for spec in ALL_TABLES}
    for table, rows in model.docs.items():
        versions = {}
        for row in rows:
            versions.setdefault(row["ref_id"], {})[row["ts"]] = {c: v for c, v in row.items() if c.startswith("data_") and c != "data_updated"}
        for ref, by_time in versions.items():
            states = []
            for ts in sorted(by_time):
                if states and states[-1][2] == by_time[ts]:
                    states[-1][1] += 1
                else:
                    before = states[-1][2] if states else by_time[ts]
                    states.append([ts, 1, by_time[ts], ",".join(c for c in before if before[c] != by_time[ts][c])])
            ends = [state[0] for state in states[1:]] + [None]
            expected.update((names[table], int(ref), s[0], end, s[1], s[3]) for s, end in zip(states, ends))
    assert rows_of(history.keep_version_history(spark, data_dir("odd"), out_dir=str(tmp_path / "history"))) == expected
    then = history.collection_as_of(spark, str(tmp_path / "history"), "User", S)
    snapshot = scan_snapshot(spark.read.parquet(f"{data_dir('odd')}/user_docs.parquet"), S)
    assert rows_of(then, ["document", "data_name"]) == Counter((int(r.ref_id), r.data_name) for r in snapshot.collect())


def test_copies_extracts_and_appended_rows(spark, model):
    src, names = data_dir("odd"), spec_for("pin").column_names
    assert rows_of(jobs.bulk_load(spark, src)) == plain(model.rows("pin", S) + model.rows("pin", W, S), names)
    assert rows_of(jobs.snapshot_table(spark, src)) == plain(model.rows("upload", S), spec_for("upload").column_names)
    assert {r.table_name: r.rows for r in jobs.export_all(spark, src).collect()} == {t: len(model.rows(t, S)) for t in EXPORTS}
    assert {r.table_name: r.rows for r in jobs.archive_extract(spark, src).collect()} == {t: len(model.rows(t, W, S)) for t in MAIN}


def test_identifier_jobs(spark, model):
    src, content = data_dir("odd"), model.latest("content", S)
    raw = [doc["data_cid"] for doc in content.values()]
    held = Counter(canonical_cid(cid) for cid in raw if cid is not None)
    spellings = {cid: len({r for r in raw if canonical_cid(r) == cid}) for cid, n in held.items() if n > 1}
    assert {r.cid: (r.documents, r.spellings) for r in identifiers.cid_collisions(spark, src).collect()} == {c: (held[c], n) for c, n in spellings.items()}
    pairs = {}
    for row in model.rows("upload", S):
        if row["user_id"] is not None and row["content_cid"] is not None:
            pairs.setdefault((row["user_id"], row["content_cid"]), []).append(row["source_cid"])
    expected = Counter((*key, len(set(found)), len(found)) for key, found in pairs.items() if len(set(found)) > 1)
    assert rows_of(identifiers.upload_spelling_pairs(spark, src)) == expected
    moved = Counter((cid, canonical_cid(cid) if (cid or "").startswith("Qm") else cid) for cid in raw)
    assert rows_of(identifiers.normalize_content_cids(spark, src), ["previous_cid", "cid"]) == moved
    legacy = {cid for cid in raw if (cid or "").startswith("Qm")}
    pins = Counter()
    for doc in model.latest("pin", S).values():
        target = content.get(doc["data_content_id"])
        cid = target and target["data_cid"]
        pins[int(doc["ref_id"]), canonical_cid(cid) if cid in legacy else cid] += 1
    assert rows_of(identifiers.rekey_table(spark, src), ["id", "content_cid"]) == pins


def test_tables_of_a_store_and_successive_windows(spark, model, loaded, merged):
    src = data_dir("odd")
    found = {r.table_name: (r.as_of, r.header, r.rows) for r in jobs.current_tables(spark, src).collect()}
    assert found == {
        t: (W if t in MAIN else S, ",".join(spec_for(t).column_names), len((merged[0] if t in MAIN else loaded)[t])) for t in EXPORTS
    }
    windows = {(r.window_end, r.table_name): r for r in jobs.migrate_successive_windows(spark, src).collect()}
    for t in EXPORTS:
        first, second = windows[W, t], windows[END, t]
        assert first.final_rows == len(merged[0][t]) and second.final_rows == first.final_rows + second.inserted


def test_counts_and_differences(spark, model, merged):
    src, users = data_dir("odd"), {row["id"]: row for row in merged[0]["user"]}
    names = {"users": "user", "cids": "content", "uploads": "upload", "pins": "pin"}
    report = {r.name: r for r in reports.reconcile_counts(spark, src).collect()}
    for name, table in names.items():
        source = sum(r["inserted_at"] is not None and r["inserted_at"] < W for r in model.rows(table, W))
        target = sum(r["updated_at"] < W for r in merged[0][table])
        assert (report["source"][name], report["target"][name], report["difference"][name]) == (source, target, source - target)
    fresh, expected = {row["id"]: row for row in model.rows("user", W)}, {}
    for id in fresh.keys() | users.keys():
        kind = "only_snapshot" if id not in users else "only_merged" if id not in fresh else "changed"
        columns = [c for c in spec_for("user").column_names if kind == "changed" and fresh[id][c] != users[id][c]]
        if kind != "changed" or columns:
            expected[id] = (kind, ",".join(columns))
    assert {r.id: (r.kind, r.columns) for r in reports.diff_against_snapshot(spark, src).collect()} == expected
