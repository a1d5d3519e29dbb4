"""The migration done again in plain Python, row by row, to compare the Spark jobs with on small data.

Tables are lists of dicts; ``_doc`` is the document that a row was inserted from.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq

from docferry.functions.cid import canonical_cid

EXPORTS = {
    "user": "user_docs", "content": "content_docs", "pin_location": "pin_location_docs", "auth_key": "auth_token_docs",
    "pin": "pin_docs", "upload": "upload_docs", "backup": "backup_docs", "pin_request": "pin_request_docs",
    "pin_sync_request": "pin_sync_request_docs",
}
MAIN, REQUESTS = list(EXPORTS)[:7], list(EXPORTS)[7:]
# Columns of each table: a body field as it is, '#' a number, '@' a time, '$' a canonical identifier.
COLUMNS = {
    "user": "id=#ref_id name picture email issuer github public_address=publicAddress inserted_at=@created updated_at=@updated",
    "content": "cid=$cid dag_size=dagSize inserted_at=@created updated_at=@updated",
    "pin_location": "id=#ref_id peer_id=peerId peer_name=peerName region",
    "auth_key": "id=#ref_id name secret user_id=#user_id inserted_at=@created updated_at=@updated deleted_at=@deleted",
    "pin": "id=#ref_id status content_cid=$content pin_location_id=#location_id inserted_at=@created updated_at=@updated",
    "upload": "id=#ref_id user_id=#user_id auth_key_id=#authToken_id content_cid=$content source_cid=content type name "
              "inserted_at=@created updated_at=@updated deleted_at=@deleted",
    "backup": "id=#ref_id upload_id=#upload_id url inserted_at=@created",
    "pin_request": "id=#ref_id content_cid=$cid attempts inserted_at=@created updated_at=@updated",
    "pin_sync_request": "id=#ref_id pin_id=#pin_id inserted_at=@created",
}
NULLABLE = {
    "user": {"picture", "github"}, "auth_key": {"deleted_at"}, "content": {"dag_size"}, "pin_location": {"peer_name", "region"},
    "upload": {"auth_key_id", "name", "deleted_at"}, "pin_request": {"attempts"},
}
ABSENT = {("content", "dag_size"): 0, ("pin_location", "peer_id"): "", ("pin_location", "peer_name"): ""}
LABELS = {
    "pin": ("status", {"PinQueued", "Pinning", "Pinned", "PinError", "Unpinned"}),
    "upload": ("type", {"Car", "Blob", "Multipart", "Upload"}),
}
KEY = {"content": ("cid",), "upload": ("user_id", "source_cid"), "backup": ("url",)}
OVERWRITE = {
    "user": "name picture email github updated_at", "content": "dag_size updated_at", "pin_location": "peer_id peer_name region",
    "auth_key": "name updated_at deleted_at", "pin": "status updated_at", "upload": "name updated_at deleted_at",
    "backup": "", "pin_request": "attempts updated_at", "pin_sync_request": "",
}
PARENTS = {
    "upload": [("user_id", "user", "id"), ("auth_key_id", "auth_key", "id"), ("content_cid", "content", "cid")],
    "backup": [("upload_id", "upload", "id")],
}


def moment(text):
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def key_of(table, row):
    return tuple(row[c] for c in KEY.get(table, ("id",)))


class Migration:
    def __init__(self, folder):
        self.docs = {t: pq.read_table(f"{folder}/{file}.parquet").to_pylist() for t, file in EXPORTS.items()}
        for rows in self.docs.values():
            for row in rows:
                row["ts"] = row["ts"].replace(tzinfo=None)

    def latest(self, table, cutoff):
        """The last version of each document before a time."""
        last = {}
        for row in self.docs[table]:
            if row["ts"] < cutoff and (row["ref_id"] not in last or row["ts"] > last[row["ref_id"]]["ts"]):
                last[row["ref_id"]] = row
        return last

    def rows(self, table, cutoff, start=None):
        """Table rows of the documents that changed last in ``[start, cutoff)``."""
        content = {int(ref): doc["data_cid"] for ref, doc in self.latest("content", cutoff).items()}
        out = []
        for doc in self.latest(table, cutoff).values():
            if start and doc["ts"] < start and table != "pin_location":
                continue
            row = {"_doc": int(doc["ref_id"]), "_ts": doc["ts"]}
            for column in COLUMNS[table].split():
                name, _, source = column.partition("=")
                sign, field = (source[0], source[1:]) if source[:1] in "#@$" and source else ("", source or name)
                if field == "content":
                    ref = doc["data_content_id"]
                    value = content.get(int(ref)) if ref else None
                else:
                    value = doc.get(field if field == "ref_id" else f"data_{field}")
                if sign == "#":
                    value = int(value) if value is not None else None
                elif sign == "@":
                    value = moment(value)
                elif sign == "$":
                    value = canonical_cid(value)
                if value is None:
                    value = cutoff if name == "updated_at" else ABSENT.get((table, name))
                row[name] = value
            out.append(row)
        return out

    def simple_rule(self, table, row):
        if any(v is None for c, v in row.items() if c[0] != "_" and c not in NULLABLE.get(table, ())):
            return "not_null"
        column, labels = LABELS.get(table, ("_doc", None))
        return "domain" if labels and row[column] not in labels else None

    def rules(self, table, rows, keys, parents):
        """The first rule that each row breaks, by document."""
        rule = {row["_doc"]: self.simple_rule(table, row) for row in rows}
        passing = [row for row in rows if not rule[row["_doc"]]]
        for columns in keys:
            count = Counter(tuple(row[c] for c in columns) for row in passing)
            for row in passing:
                if count[tuple(row[c] for c in columns)] > 1:
                    rule[row["_doc"]] = "repeated_key"
        for column, parent, key in PARENTS.get(table, ()) if parents is not None else ():
            held = {row[key] for row in parents[parent]}
            for row in rows:
                if not rule[row["_doc"]] and row[column] is not None and row[column] not in held:
                    rule[row["_doc"]] = "missing_parent"
        return rule

    def load(self, tables, cutoff):
        """A full load: tables, and the rule that refused each document."""
        loaded, refused = {}, {}
        for table in tables:
            rows = self.rows(table, cutoff)
            keys = dict.fromkeys([("cid",) if table == "content" else ("id",), KEY.get(table, ("id",))])
            refused[table] = self.rules(table, rows, keys, loaded)
            loaded[table] = [row for row in rows if not refused[table][row["_doc"]]]
        return loaded, refused

    def merge(self, tables, before, start, end):
        """Merge a window: tables, refusals, counts, merged rows per table, and the map of discarded uploads."""
        after, refused, counts, deltas, discards = {}, {}, {}, {}, {}
        for table in tables:
            rows = self.rows(table, end, start)
            stored = {key_of(table, row): dict(row) for row in before[table]}
            if table == "upload":
                best = {}
                for row in rows:
                    if not self.simple_rule(table, row):
                        best[key_of(table, row)] = max(best.get(key_of(table, row), row), row, key=lambda r: (r["updated_at"], r["id"]))
                for row in rows:
                    if not self.simple_rule(table, row):
                        kept = stored.get(key_of(table, row), best[key_of(table, row)])["id"]
                        if kept != row["id"]:
                            discards[row["id"]] = kept
            if table == "backup":
                rows = [row | {"upload_id": discards.get(row["upload_id"], row["upload_id"])} for row in rows]
            refused[table] = self.rules(table, rows, [("cid",) if table == "content" else ("id",)], after)
            order = {"upload": lambda r: (r["updated_at"], r["id"]), "backup": lambda r: -r["id"]}.get(table, lambda r: 0)
            delta = {}
            for row in sorted((r for r in rows if not refused[table][r["_doc"]]), key=order):
                delta[key_of(table, row)] = row
            count = Counter()
            for key, row in delta.items():
                if key not in stored:
                    stored[key], action = dict(row), "inserted"
                elif not OVERWRITE[table] or table == "upload" and row["updated_at"] <= stored[key]["updated_at"]:
                    action = "kept"
                else:
                    stored[key].update({c: row[c] for c in OVERWRITE[table].split()})
                    action = "applied"
                count[action] += 1
            after[table], counts[table], deltas[table] = list(stored.values()), count, delta
        return after, refused, counts, deltas, discards
