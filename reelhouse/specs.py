"""Declarative descriptions of raw dumps, warehouse tables and foreign keys.

Generic operators in this package know nothing about films: they receive
these specs and turn them into DataFrame expressions.  The film and
television model itself lives in :mod:`reelhouse.plans.model`.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RawField:
    """One column of a raw dump.

    ``kind`` is ``text`` (kept as given), ``int`` (an optional minus and
    decimal digits within ``lo..hi``, stored as ``sql_type``) or
    ``rating`` (digits with an optional fraction, rounded half up to one
    place, stored as ``decimal(3,1)`` within ``lo..hi`` tenths).
    """

    name: str
    kind: str = "text"
    sql_type: str = "string"
    lo: int | None = None
    hi: int | None = None

    @property
    def typed(self) -> bool:
        return self.kind != "text"


@dataclass(frozen=True)
class RawDataset:
    """A raw tab-separated dump: its published name, table name and fields."""

    name: str
    table: str
    fields: tuple[RawField, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def typed_fields(self) -> list[RawField]:
        return [f for f in self.fields if f.typed]

    @property
    def key(self) -> str:
        """The first column, used to identify a row in reports."""
        return self.fields[0].name

    @property
    def file_name(self) -> str:
        return f"{self.name}.tsv.gz"


@dataclass(frozen=True)
class Column:
    name: str
    sql_type: str
    not_null: bool = False
    max_length: int | None = None
    domain: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table.

    ``primary_key`` names the key columns; ``generated_id`` marks a serial
    ``id`` key that the load assigns, ordered by ``id_order``.  ``unique``
    is an optional UNIQUE constraint whose rows with a NULL part never
    collide.
    """

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    generated_id: bool = False
    id_order: tuple[str, ...] = ()
    parents: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def built_columns(self) -> list[str]:
        """Columns a builder produces: everything but a generated id."""
        return [c.name for c in self.columns if not (self.generated_id and c.name == "id")]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null and not (self.generated_id and c.name == "id")]

    @property
    def length_limited(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]

    @property
    def enumerated(self) -> list[Column]:
        return [c for c in self.columns if c.domain is not None]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """A MATCH SIMPLE foreign key: a NULL child key always passes.

    ``on_orphan`` says what a load does with child rows whose key has no
    parent: ``prune`` removes them, ``fail`` fails the load.  ``on_delete``
    is the action when a referenced parent row is deleted.
    """

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    on_orphan: str
    on_delete: str
