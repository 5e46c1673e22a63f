"""Normalize chat records with mixed layouts into canonical turns, using only Spark SQL functions.

A record's schema *fingerprint* is a hash of its nested field paths. Each distinct fingerprint is matched to a
declarative :class:`Layout` once, and then serves as the join key for looking up each record's layout.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from rallylab.operators.relational import join_lookup
from rallylab.sources.tables import publish
from rallylab.workspace import materialize, run_folder

_NODES_SCHEMA = "array<struct<path: string, value: variant>>"
_VARIANT_SCALAR_TYPES = (
    *(StringType, CharType, VarcharType, NumericType, BooleanType, BinaryType),
    *(DateType, TimestampType, TimestampNTZType, VariantType),
)


def _get_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _get_text(value: Column, path: str) -> Column:
    """Extract a text field, which is either a string or a list of parts that each have a ``text``."""
    parts = F.transform(
        _get_field(value, path, "array<variant>"),
        lambda part: _get_field(part, "text", "string"),
    )
    return F.coalesce(
        F.array_join(parts, ""), _get_field(value, path, "string"), F.lit("")
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FixedRoleTurn:
    """Maps the field ``text`` and the optional field ``more``, joined by a blank line, to a turn with a fixed ``role``.

    An ``optional`` turn may be missing from the record, and is dropped if it is empty.
    """

    role: str
    text: str
    more: str | None = None
    optional: bool = False

    def required(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        parts = [
            F.nullif(_get_text(record, path), F.lit(""))
            for path in (self.text, self.more)
            if path
        ]
        turns = F.array(_build_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageList:
    """Maps each element of the list at ``path`` to a turn, or the record itself if there is no path."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> list[str]:
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role, "string")
            role_cases = [
                F.when(role == old, new) for old, new in self.role_names.items()
            ]
            return _build_turn(
                F.coalesce(*role_cases, role), _get_text(message, self.text)
            )

        return F.transform(
            (
                _get_field(record, self.path, "array<variant>")
                if self.path
                else F.array(record)
            ),
            to_turn,
        )


@dataclass(frozen=True)
class Layout:
    """Maps a record schema to turns, numbered from the value of the field ``position`` if given, otherwise from 0."""

    name: str
    parts: Sequence[FixedRoleTurn | MessageList]
    position: str | None = None

    def required(self) -> list[str]:
        return [path for part in self.parts for path in part.required()] + (
            [self.position] if self.position else []
        )


_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)

# Common layouts of chat and instruction datasets. A record matches the first one whose required fields it has.
LAYOUTS = (
    Layout("turn_rows", [MessageList(None, "role", "text")], position="turn"),
    Layout("messages", [_SYSTEM_TURN, MessageList("messages", "role", "content")]),
    Layout(
        "from_value",
        [
            _SYSTEM_TURN,
            MessageList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", "input"),
            FixedRoleTurn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", "context"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "completion"),
        ],
    ),
    Layout(
        "prompt_response",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "question"),
            FixedRoleTurn("assistant", "answer"),
        ],
    ),
)


def _to_variant_compatible(value: Column, data_type: DataType) -> Column | None:
    """Drop the nested fields that a variant cannot represent. Return None if nothing remains."""
    if _is_variant_compatible(data_type):
        return value
    if isinstance(data_type, StructType):
        positional = value.cast(
            StructType(
                [
                    StructField(f"_{i}", child.dataType)
                    for i, child in enumerate(data_type)
                ]
            )
        )
        first_indices = {name: data_type.names.index(name) for name in data_type.names}
        children = {
            name: _to_variant_compatible(positional[f"_{i}"], data_type[i].dataType)
            for name, i in first_indices.items()
        }
        compatible_fields = [
            child.alias(name) for name, child in children.items() if child is not None
        ]
        return (
            F.when(value.isNotNull(), F.struct(*compatible_fields))
            if compatible_fields
            else None
        )
    if (
        isinstance(data_type, ArrayType)
        and _to_variant_compatible(value[0], data_type.elementType) is not None
    ):
        return F.transform(
            value,
            lambda element: _to_variant_compatible(element, data_type.elementType),
        )
    return value.cast("string") if isinstance(data_type, NullType) else None


def _is_variant_compatible(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return len(set(data_type.names)) == len(data_type) and all(
            _is_variant_compatible(child.dataType) for child in data_type
        )
    if isinstance(data_type, MapType):
        return isinstance(data_type.keyType, StringType) and _is_variant_compatible(
            data_type.valueType
        )
    return (
        _is_variant_compatible(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else isinstance(data_type, _VARIANT_SCALAR_TYPES)
    )


def to_variant_records(
    df: DataFrame, id_col: str = "conv_id", record_col: str | None = None
) -> DataFrame:
    """Convert rows to ``conv_id`` and a variant ``record``, so that tables with different schemas can be unioned.

    The record is the JSON string, struct or variant in ``record_col`` if given, otherwise the whole row. Malformed
    JSON becomes null. Fields that no layout could read, such as vectors and maps with numeric keys, are dropped. If
    field names are duplicated, only the first occurrence is kept.
    """
    selected = df.select(
        F.col(id_col), F.col(record_col) if record_col else F.struct("*")
    ).toDF("conv_id", "record")
    record = F.col("record")
    data_type = selected.schema["record"].dataType
    if isinstance(data_type, StructType):
        compatible = _to_variant_compatible(record, data_type)
        record = (
            F.parse_json(F.lit("{}"))
            if compatible is None
            else F.to_variant_object(compatible)
        )
    return selected.withColumn(
        "record",
        F.try_parse_json(record) if isinstance(data_type, StringType) else record,
    )


def _child_nodes(node: Column) -> Column:
    def build_child(path_segment: Column, value: Column) -> Column:
        return F.struct(
            F.concat(node["path"], path_segment).alias("path"), value.alias("value")
        )

    entries = F.map_entries(_get_field(node["value"], "", "map<string, variant>"))
    fields = F.transform(
        entries,
        lambda entry: build_child(F.concat(F.lit("."), entry["key"]), entry["value"]),
    )
    elements = F.transform(
        _get_field(node["value"], "", "array<variant>"),
        lambda element: build_child(F.lit("[]"), element),
    )
    return F.coalesce(fields, elements, F.array())


def field_paths(record: Column, depth: int) -> Column:
    """Return the sorted, distinct field paths down to ``depth``, such as ``$.messages[].role``. Values are ignored."""

    def build_state(paths: Column, level: Column) -> Column:
        return F.struct(
            paths.cast("array<string>").alias("paths"),
            level.cast(_NODES_SCHEMA).alias("level"),
        )

    def collect_paths(acc: Column) -> Column:
        return F.array_union(acc["paths"], acc["level"]["path"])

    def expand_level(acc: Column, _: Column) -> Column:
        return build_state(
            collect_paths(acc), F.flatten(F.transform(acc["level"], _child_nodes))
        )

    initial_state = build_state(
        F.array(),
        _child_nodes(F.struct(F.lit("$").alias("path"), record.alias("value"))),
    )
    return F.sort_array(
        F.aggregate(
            F.array_repeat(F.lit(0), depth - 1),
            initial_state,
            expand_level,
            collect_paths,
        )
    )


def _layout_field_paths(layouts: Sequence[Layout]) -> Column:
    required_paths = [path for layout in layouts for path in layout.required()]
    return field_paths(
        F.col("record"),
        max(1 + path.count(".") + path.count("[]") for path in required_paths),
    )


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, ``records`` count and ``layout`` (null if none matches)."""
    layout_cases = [
        F.when(
            F.size(
                F.array_except(
                    F.lit([f"$.{path}" for path in layout.required()]), "paths"
                )
            )
            == 0,
            layout.name,
        )
        for layout in layouts
    ]
    schemas = (
        records.select(_layout_field_paths(layouts).alias("paths"))
        .groupBy("paths")
        .agg(F.count("*").alias("records"))
    )
    return schemas.select(
        F.xxhash64("paths").alias("fingerprint"),
        "*",
        F.coalesce(*layout_cases).alias("layout"),
    )


def assign_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, out_dir: str | None = None
) -> DataFrame:
    """Return every record with its ``fingerprint`` and ``layout``.

    Unmatched records have a null layout and need a custom mapping. They are written to the ``quarantine`` table in
    ``out_dir``, or in the shared folder by default, and a warning is logged with their count and location.
    """
    schemas = materialize(
        profile_schemas(records, layouts).select("fingerprint", "layout", "records")
    )
    fingerprinted = records.select(
        "conv_id",
        "record",
        F.xxhash64(_layout_field_paths(layouts)).alias("fingerprint"),
    )
    joined = join_lookup(
        fingerprinted,
        schemas.drop("records").dropna(),
        ["fingerprint"],
        spread_by="conv_id",
    )

    n_unmatched = schemas.where(F.isnull("layout")).agg(F.sum("records")).first()[0]
    quarantine_path = f"{run_folder(records.sparkSession, out_dir)}/quarantine"
    if n_unmatched or out_dir:
        publish(
            joined.where(F.isnull("layout") & bool(n_unmatched)).drop("layout"),
            quarantine_path,
        )
    if n_unmatched:
        logging.getLogger(__name__).warning(
            "%d chat records fit no layout and were set aside in %s.",
            n_unmatched,
            quarantine_path,
        )
    return joined


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, out_dir: str | None = None
) -> DataFrame:
    """Explode the output of :func:`to_variant_records` into one row per turn.

    The columns are ``conv_id``, ``turn``, ``role``, ``text`` and ``layout``. Null roles and texts become empty
    strings; null ids and positions stay null. Extra fields and columns are ignored, and duplicate records produce
    duplicate turns. A record that is null or matches no layout produces no turns, and is counted and quarantined by
    :func:`assign_layouts`.
    """
    record = F.col("record")
    layout_name = F.col("layout")
    turn_cases = [
        F.when(
            layout_name == layout.name,
            F.concat(*[part.turns(record) for part in layout.parts]),
        )
        for layout in layouts
    ]
    start_cases = [
        F.when(
            layout_name == layout.name,
            (
                _get_field(record, layout.position, "bigint")
                if layout.position
                else F.lit(0)
            ),
        )
        for layout in layouts
    ]
    return (
        assign_layouts(records, layouts, out_dir)
        .select(
            "conv_id",
            "layout",
            F.coalesce(*start_cases).cast("long").alias("start"),
            F.posexplode(F.coalesce(*turn_cases)),
        )
        .select("conv_id", F.try_add("start", "pos").alias("turn"), "col.*", "layout")
    )
