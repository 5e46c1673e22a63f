"""Repairing the structure of conversations with the cheapest edits of :mod:`~rallylab.llm.role_edits`.

Faults are found and edits applied in Spark SQL; Python sees two letters per row and no text. A conversation too long
for one row is cut into parts. Each part is reduced to its matrix of costs, the matrices tell every part in which
state it is entered and what finishing costs after it, and all parts are then edited side by side.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rallylab.llm.chat import TURNS_PER_PART, split_turns_by_rank
from rallylab.llm.role_edits import (
    START,
    STATES,
    EditCosts,
    RoleEditor,
    repaired_turns,
    step_back,
)
from rallylab.operators.relational import join_lookup
from rallylab.operators.sequences import propagate_block_state
from rallylab.workspace import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_LAST_NON_WHITESPACE_PATTERN = r"(?s)\A.*([^\x20\x09-\x0D])"
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_PART_KEY = ["key", "part"]
_LINK_SCHEMA = "struct<state: int, ahead: array<bigint>, turn: bigint, initial: string>"


def _turn_order() -> list[Column]:
    return [F.col("turn"), F.col("role"), F.col("text")]


def _collect_turns(turns: DataFrame, repeated: Column, *group_cols: str) -> DataFrame:
    """Aggregate turns into one row per group, with the sorted ``rows`` and their ``symbols``."""
    first_char = F.left("role", F.lit(1))
    last_char = F.regexp_extract("text", _LAST_NON_WHITESPACE_PATTERN, 1)
    flagged = turns.withColumns({"repeated": repeated, "last": last_char})
    fault = (
        F.when(flagged.last == "", "b")
        .when(flagged.repeated, "d")
        .when(~flagged.last.isin(*".!?"), "t")
        .otherwise("-")
    )
    initial = F.when(first_char.isin(*"sua"), first_char).otherwise("x")
    row = F.struct(
        *_turn_order(), "repeated", initial.alias("initial"), fault.alias("fault")
    )
    grouped = flagged.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    symbols = F.zip_with(
        "rows.initial", "rows.fault", lambda initial, fault: F.concat(initial, fault)
    )
    return grouped.withColumn("symbols", F.array_join(symbols, ""))


def _group_by_conversation(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
        > 1
    )
    null_part_cols = {
        "part": F.lit(None).cast("long"),
        "link": F.lit(None).cast(_LINK_SCHEMA),
    }
    return _collect_turns(turns.repartition("key"), is_duplicate, "key").withColumns(
        null_part_cols
    )


def _group_by_part(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns by part. To avoid hot keys, first occurrences are aggregated and joined back on exact position."""
    split_turns = materialize(
        split_turns_by_rank(turns, _turn_order(), turns_per_part).withColumn(
            "place", F.struct("part", "turn")
        )
    )
    dedup_key = ["key", "role", "text"]
    first_occurrences = split_turns.groupBy(*dedup_key).agg(
        F.min("place").alias("place"), F.lit(1).alias("first")
    )
    exploded = (
        split_turns.join(first_occurrences, [*dedup_key, "place"], "left")
        .repartition(*_PART_KEY)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return materialize(
        _collect_turns(exploded, ~F.col("copy").eqNullSafe(F.col("first")), *_PART_KEY)
    )


def _apply_editor_udf(
    costs: EditCosts, func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Evaluate ``func(editor, *values)`` per row with one editor per task, deduplicating calls within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        editor = RoleEditor(costs)
        for batch in batches:
            rows = list(zip(*[field.to_pylist() for field in batch.flatten()]))
            results = {
                key: func(editor, *row)
                for key, row in {repr(row): row for row in rows}.items()
            }
            yield pa.array([results[repr(row)] for row in rows], arrow_type)

    return F.arrow_udf(apply, return_type)(F.struct(*columns))


def _link_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's ``link``: its entry state, the cost-to-go after it, and the preceding turn and role initial."""

    def get_exit_states(
        editor: RoleEditor, symbols: str, cost_to_go: list[int]
    ) -> list[int]:
        return [editor.cheapest(symbols, state, cost_to_go).state for state in STATES]

    last_turn = F.struct(
        *[F.element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "initial")]
    ).alias("last")
    cost_matrix = _apply_editor_udf(
        costs, RoleEditor.transition, "array<array<bigint>>", "symbols"
    ).alias("effect")
    summaries = parts.select(*_PART_KEY, last_turn, cost_matrix)
    cost_to_go_df = propagate_block_state(
        summaries,
        ["key"],
        F.desc("part"),
        step_back,
        RoleEditor(costs).at_end,
        "ahead array<bigint>",
    )

    exit_states = _apply_editor_udf(
        costs, get_exit_states, "array<int>", "symbols", "ahead"
    ).alias("effect")
    summaries = parts.join(cost_to_go_df, _PART_KEY).select(
        *_PART_KEY, "last", "ahead", exit_states
    )
    entry_state_df = propagate_block_state(
        summaries,
        ["key"],
        "part",
        lambda state, transitions: transitions[state],
        START,
        "state int",
    )

    part_window = Window.partitionBy("key").orderBy("part")
    cost_to_go = F.when(F.lead("part").over(part_window).isNotNull(), F.col("ahead"))
    link = F.struct(
        "state",
        cost_to_go,
        *[F.lag(f"last.{name}").over(part_window) for name in ("turn", "initial")],
    )
    return parts.join(
        materialize(
            entry_state_df.select(*_PART_KEY, link.cast(_LINK_SCHEMA).alias("link"))
        ),
        _PART_KEY,
    )


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_edits(
        editor: RoleEditor,
        symbols: str,
        state: int | None,
        cost_to_go: list[int] | None,
    ) -> tuple:
        path = editor.cheapest(symbols, state or START, cost_to_go)
        return (
            path.audit,
            path.cost,
            repaired_turns(symbols, path.audit, state or START),
        )

    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        role = F.coalesce(edit["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            role.alias("role"), text.alias("text"), row["turn"].alias("source_turn")
        )

    plan_schema = "struct<audit: string, cost: bigint, edits: array<struct<row: int, role: string>>>"
    turn_numbers = F.array_distinct(
        F.array_compact(F.array_prepend("rows.turn", F.col("link.turn")))
    )
    gap_count = (
        F.try_subtract(F.array_max(turn_numbers), F.array_min(turn_numbers))
        - F.size(turn_numbers)
        + 1
    )
    initials = F.concat_ws("", "link.initial", "rows.initial")
    counts = {
        "gaps": F.when(F.size(turn_numbers) > 0, gap_count).otherwise(0),
        **{name: F.regexp_count("symbols", F.lit(name[0])) for name in FAULT_TYPES},
        "illegal": F.length(initials)
        - 1
        - F.regexp_count(initials, F.lit(_VALID_ROLE_PAIR_PATTERN)),
    }
    return parts.withColumn(
        "plan",
        _apply_editor_udf(
            costs, plan_edits, plan_schema, "symbols", "link.state", "link.ahead"
        ),
    ).select(
        "key.conv_id",
        "part",
        F.transform("plan.edits", build_turn).alias("turns"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
        "plan.cost",
        "plan.audit",
    )


def repair(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply minimum-cost edits so that roles alternate, given ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Each row gets the first fault that matches: *blank* (only whitespace), *duplicate* (same role and text as an
    earlier row) or *truncated* (no terminal punctuation). Blank and duplicate rows are deleted. Other rows are kept,
    reassigned the expected role or deleted, and empty turns may be inserted. Roles are identified by their initials.

    The result has ``conv_id``, ``part``, the repaired ``turns``, the ``COUNT_COLUMNS`` and ``audit`` (one letter per
    edit). ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent rows.
    Each conversation is one row with a null part, unless it has more than ``turns_per_part`` rows. It is then split
    into numbered parts whose turns, counts and audits combine to exactly the unsplit result.

    Rows are ordered by turn (nulls first), then by role and text. Null roles and texts are treated as empty strings,
    texts are never truncated, identical rows count as duplicates, and rows with a null id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    keyed = turns.select(
        F.struct("conv_id").alias("key"), F.col("turn").cast("long"), role, text
    )
    long_conversations = materialize(
        keyed.groupBy("key").count().where(F.col("count") > turns_per_part)
    )
    if long_conversations.isEmpty():
        return _apply_edits(_group_by_conversation(keyed), costs)
    flagged = join_lookup(
        keyed.withColumn("hash", F.xxhash64("turn", "text")),
        long_conversations,
        ["key"],
        spread_by="hash",
    )
    short_df, long_df = (
        flagged.where(predicate("count")).select(*keyed.columns)
        for predicate in (F.isnull, F.isnotnull)
    )
    return _apply_edits(
        _group_by_conversation(short_df).unionByName(
            _link_parts(_group_by_part(long_df, turns_per_part), costs)
        ),
        costs,
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (batch[row : row + 1] for batch in batches for row in range(len(batch)))
    for _, conversation in groupby(parts, lambda part: part["conv_id"][0]):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in conversation:
            [values] = part.to_pylist()
            totals = {
                name: total + (values[name] or 0) for name, total in totals.items()
            }
            audits.append(values["audit"])
            if values["listed"]:
                digest.update(separator + values["listed"])
                separator = b"\n"
        values = totals | {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {
                "conv_id": part["conv_id"],
                **{name: [value] for name, value in values.items()},
            }
        )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report the ``COUNT_COLUMNS``, ``audit`` and SHA-256 of the ``role:text`` lines per conversation.

    ``repaired`` is the output of :func:`repair`. Every ``conv_id`` in ``expected`` is included, even if it has no
    rows. Partial digests cannot be merged, so the parts of a long conversation are streamed through a single task.
    All other conversations are hashed without a shuffle.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    serialized = repaired.withColumn(
        "listed", F.array_join(lines, "\n").cast("binary")
    ).drop("turns")
    columns = (
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("listed", 256).alias("repaired_sha256"),
    )
    unsplit = serialized.where(F.isnull("part")).select(*columns)
    parts = (
        serialized.where(F.isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    report = unsplit.union(parts.mapInArrow(_merge_parts, unsplit.schema))
    if expected is None:
        return report
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    keyed = report.select(F.struct("conv_id").alias("key"), *defaults)
    joined = keyed.join(
        expected.select(F.struct("conv_id").alias("key")).distinct(), "key", "full"
    )
    return joined.select("key.conv_id", *defaults).fillna(defaults)
