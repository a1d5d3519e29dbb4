"""Table specifications: columns, keys, references, labels and merge policy as data.

Each target table is described once by a frozen :class:`TableSpec`. Jobs walk
an ordered list of specs, so adding or changing a table is a data change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from docferry import settings


@dataclass(frozen=True)
class Field:
    """A table column and where its values come from.

    ``source`` is a column of the exported documents, or of the content lookup joined to them. ``read`` names how its
    text becomes the column: ``value`` (as it is), ``time`` (ISO text), ``number`` (a document id) or ``identifier``
    (canonical content identifier). ``absent`` replaces a missing value; ``RUN_TIME`` stands for the time of the run.
    """

    name: str
    kind: str
    source: str
    read: str = "value"
    absent: object = None


RUN_TIME = object()

ID = Field("id", "bigint", "ref_id", "number")
INSERTED_AT = Field("inserted_at", "timestamp", "data_created", "time")
UPDATED_AT = Field("updated_at", "timestamp", "data_updated", "time", RUN_TIME)
DELETED_AT = Field("deleted_at", "timestamp", "data_deleted", "time")
# Identifier of the referenced content document, in canonical form and as it was spelled.
CONTENT_CID = Field("content_cid", "string", "_content_cid")
SOURCE_CID = Field("source_cid", "string", "_source_cid")


def text(name: str, source: str | None = None, absent: str | None = None) -> Field:
    return Field(name, "string", f"data_{source or name}", absent=absent)


def link(name: str, source: str) -> Field:
    """The id of the document that reference field ``source`` points at."""
    return Field(name, "bigint", f"data_{source}_id", "number")


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` holds the id of a ``parent`` row (its ``parent_column``).

    ``field`` is the document body field holding the reference, when the
    column comes from one (``None`` for identifiers resolved through a lookup).
    ``required`` references must be present in the document. ``enforced``
    references are declared foreign keys: a load refuses rows whose parent
    was not loaded.
    """

    column: str
    parent: str
    parent_column: str
    field: str | None = None
    required: bool = False
    enforced: bool = False


@dataclass(frozen=True)
class MergePolicy:
    """How a change window merges into the table.

    kind:
        ``upsert``            insert new keys, overwrite ``overwrite`` columns on a match;
        ``upsert_if_newer``   the same, only when ``guard`` is strictly greater in the delta;
        ``insert_if_absent``  insert new keys, never change existing rows.
    """

    kind: str
    key: tuple[str, ...]
    overwrite: tuple[str, ...] = ()
    guard: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    collection: str
    export: str
    fields: tuple[Field, ...]
    nullable: frozenset[str]
    primary_key: tuple[str, ...]
    merge: MergePolicy
    unique_keys: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    labels: tuple[tuple[str, tuple[str, ...]], ...] = ()
    sensitive: tuple[str, ...] = ()
    change_indexed: bool = True
    resolves_content: bool = False

    @property
    def columns(self) -> list[tuple[str, str]]:
        """Name and type of each column, in order."""
        return [(f.name, f.kind) for f in self.fields]

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [name for name in self.column_names if name not in self.nullable]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """Primary key first, then the other unique keys."""
        return [self.primary_key, *self.unique_keys]

    @property
    def schema(self) -> StructType:
        """Spark schema of the table. Every field is nullable: files enforce no NOT NULL, so the
        required columns are checked by the integrity rules instead."""
        return StructType([StructField(name, _parse_datatype_string(kind), True) for name, kind in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {kind}" for name, kind in self.columns)

    def label_map(self) -> dict[str, tuple[str, ...]]:
        return dict(self.labels)


USER = TableSpec(
    name="user",
    collection="User",
    export="user_docs",
    fields=(
        ID, text("name"), text("picture"), text("email"), text("issuer"), text("github"),
        text("public_address", "publicAddress"), INSERTED_AT, UPDATED_AT,
    ),
    nullable=frozenset({"picture", "github"}),
    primary_key=("id",),
    merge=MergePolicy("upsert", ("id",), ("name", "picture", "email", "github", "updated_at")),
    sensitive=("email",),
)

CONTENT = TableSpec(
    name="content",
    collection="Content",
    export="content_docs",
    fields=(
        Field("cid", "string", "data_cid", "identifier"), Field("dag_size", "bigint", "data_dagSize", absent=0),
        INSERTED_AT, UPDATED_AT,
    ),
    nullable=frozenset({"dag_size"}),
    primary_key=("cid",),
    merge=MergePolicy("upsert", ("cid",), ("dag_size", "updated_at")),
)

PIN_LOCATION = TableSpec(
    name="pin_location",
    collection="PinLocation",
    export="pin_location_docs",
    fields=(
        ID, text("peer_id", "peerId", absent=""), text("peer_name", "peerName", absent=""), text("region"),
    ),
    nullable=frozenset({"peer_name", "region"}),
    primary_key=("id",),
    merge=MergePolicy("upsert", ("id",), ("peer_id", "peer_name", "region")),
    change_indexed=False,
)

AUTH_KEY = TableSpec(
    name="auth_key",
    collection="AuthToken",
    export="auth_token_docs",
    fields=(
        ID, text("name"), text("secret"), link("user_id", "user"), INSERTED_AT, UPDATED_AT, DELETED_AT,
    ),
    nullable=frozenset({"deleted_at"}),
    primary_key=("id",),
    merge=MergePolicy("upsert", ("id",), ("name", "updated_at", "deleted_at")),
    references=(Reference("user_id", "user", "id", field="user", required=True),),
    sensitive=("secret",),
)

PIN = TableSpec(
    name="pin",
    collection="Pin",
    export="pin_docs",
    fields=(
        ID, text("status"), CONTENT_CID, link("pin_location_id", "location"), INSERTED_AT, UPDATED_AT,
    ),
    nullable=frozenset(),
    primary_key=("id",),
    merge=MergePolicy("upsert", ("id",), ("status", "updated_at")),
    references=(
        Reference("content_cid", "content", "cid"),
        Reference("pin_location_id", "pin_location", "id", field="location"),
    ),
    labels=(("status", settings.PIN_STATUS_LABELS),),
    resolves_content=True,
)

UPLOAD = TableSpec(
    name="upload",
    collection="Upload",
    export="upload_docs",
    fields=(
        ID, link("user_id", "user"), link("auth_key_id", "authToken"), CONTENT_CID, SOURCE_CID, text("type"),
        text("name"), INSERTED_AT, UPDATED_AT, DELETED_AT,
    ),
    nullable=frozenset({"auth_key_id", "name", "deleted_at"}),
    primary_key=("id",),
    unique_keys=(("user_id", "source_cid"),),
    merge=MergePolicy("upsert_if_newer", ("user_id", "source_cid"), ("name", "updated_at", "deleted_at"), "updated_at"),
    references=(
        Reference("user_id", "user", "id", field="user", required=True, enforced=True),
        Reference("auth_key_id", "auth_key", "id", field="authToken", enforced=True),
        Reference("content_cid", "content", "cid", enforced=True),
    ),
    labels=(("type", settings.UPLOAD_TYPE_LABELS),),
    resolves_content=True,
)

BACKUP = TableSpec(
    name="backup",
    collection="Backup",
    export="backup_docs",
    fields=(
        ID, link("upload_id", "upload"), text("url"), INSERTED_AT,
    ),
    nullable=frozenset(),
    primary_key=("id",),
    unique_keys=(("url",),),
    merge=MergePolicy("insert_if_absent", ("url",)),
    references=(Reference("upload_id", "upload", "id", field="upload", required=True, enforced=True),),
)

PIN_REQUEST = TableSpec(
    name="pin_request",
    collection="PinRequest",
    export="pin_request_docs",
    fields=(
        ID, Field("content_cid", "string", "data_cid", "identifier"), Field("attempts", "int", "data_attempts"),
        INSERTED_AT, UPDATED_AT,
    ),
    nullable=frozenset({"attempts"}),
    primary_key=("id",),
    merge=MergePolicy("upsert", ("id",), ("attempts", "updated_at")),
    references=(Reference("content_cid", "content", "cid"),),
)

PIN_SYNC_REQUEST = TableSpec(
    name="pin_sync_request",
    collection="PinSyncRequest",
    export="pin_sync_request_docs",
    fields=(
        ID, link("pin_id", "pin"), INSERTED_AT,
    ),
    nullable=frozenset(),
    primary_key=("id",),
    merge=MergePolicy("insert_if_absent", ("id",)),
    references=(Reference("pin_id", "pin", "id", field="pin", required=True),),
)

# The seven main tables in load order (parents first) and the request layer,
# which replaces the main tables when it is migrated.
MAIN_TABLES = (USER, CONTENT, PIN_LOCATION, AUTH_KEY, PIN, UPLOAD, BACKUP)
REQUEST_TABLES = (PIN_REQUEST, PIN_SYNC_REQUEST)
ALL_TABLES = (USER, AUTH_KEY, CONTENT, PIN_LOCATION, PIN, UPLOAD, BACKUP, PIN_REQUEST, PIN_SYNC_REQUEST)
# Export order of the export-only job.
EXPORT_ORDER = (USER, CONTENT, PIN_LOCATION, AUTH_KEY, PIN, PIN_REQUEST, UPLOAD, PIN_SYNC_REQUEST, BACKUP)

BY_NAME = {spec.name: spec for spec in ALL_TABLES}
BY_COLLECTION = {spec.collection: spec for spec in ALL_TABLES}


def spec_for(name_or_collection: str) -> TableSpec:
    if name_or_collection in BY_NAME:
        return BY_NAME[name_or_collection]
    if name_or_collection in BY_COLLECTION:
        return BY_COLLECTION[name_or_collection]
    raise KeyError(f"unknown table or collection: {name_or_collection!r}")
