"""Render canonical turns as training text with a loss mask, and parse it back, using only Spark SQL functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab.llm.layouts import LAYOUTS, Layout, extract_canonical_turns
from rallylab.operators.relational import join_lookup
from rallylab.operators.sequences import with_running_aggregates
from rallylab.workspace import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    In texts, a backslash is escaped as ``\\0``, the opening marker as ``\\1`` and the closing marker as ``\\2``. In
    roles, a newline is also escaped as ``\\3``. This is reversible and prevents a text from injecting a turn.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = {self.opening, self.closing}
        if len(markers) < 2 or not all(
            re.fullmatch(r"<[^<>\\\n]+>", marker) for marker in markers
        ):
            raise ValueError(
                "The markers must differ, and each be a name in angle brackets."
            )

    def _codes(self, is_role: bool) -> list[tuple[Column, Column]]:
        reserved_strings = ["\\", self.opening, self.closing] + ["\n"] * is_role
        return [
            (F.lit(reserved), F.lit(f"\\{index}"))
            for index, reserved in enumerate(reserved_strings)
        ]

    def escape(self, text: Column, is_role: bool = False) -> Column:
        for reserved, escaped in self._codes(is_role):
            text = F.replace(text, reserved, escaped)
        return text

    def unescape(self, text: Column, is_role: bool = False) -> Column:
        for reserved, escaped in reversed(self._codes(is_role)):
            text = F.replace(text, escaped, reserved)
        return text


def _turn_order() -> list[Column]:
    return [F.isnull("turn"), F.col("turn"), F.col("role"), F.col("text")]


def split_turns_by_rank(
    turns: DataFrame, order_by: Sequence[Column], turns_per_part: int
) -> DataFrame:
    """Assign turns to a ``part`` by rank within ``key``, returning each distinct turn with its ``copies`` per part.

    Ranks are computed over range partitions, so neither a conversation nor its tied turns have to fit in one task.
    """
    distinct_turns = turns.groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    partitioned = materialize(
        distinct_turns.repartitionByRange("key", *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    ranked = with_running_aggregates(
        partitioned,
        ["key"],
        F.struct(*order_by),
        sums={"end": F.col("copies")},
        block=F.col("range"),
    )

    start = F.col("end") - F.col("copies")
    end = F.col("end")
    part_start = F.col("part") * turns_per_part
    parts = F.sequence(
        *[
            F.call_function("div", rank, F.lit(turns_per_part))
            for rank in (start, end - 1)
        ]
    )
    copies_in_part = F.least(end, part_start + turns_per_part) - F.greatest(
        start, part_start
    )
    return ranked.withColumn("part", F.explode(parts)).select(
        *turns.columns, "part", copies_in_part.alias("copies")
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` number to conversations with more than ``turns_per_part`` turns; it is null for all others."""
    keyed = turns.withColumn("key", F.struct("conv_id"))
    null_part = F.lit(None).cast("long").alias("part")
    oversized_keys = materialize(
        keyed.groupBy("key").count().where(F.col("count") > turns_per_part)
    )
    if oversized_keys.isEmpty():
        return turns.select("*", null_part)
    joined = join_lookup(
        keyed.withColumn("hash", F.xxhash64("turn", "text")),
        oversized_keys,
        ["key"],
        spread_by="hash",
    )
    unsplit_turns = joined.where(F.isnull("count")).select(
        *keyed.columns, null_part, F.lit(1).alias("copies")
    )
    split_turns = split_turns_by_rank(
        joined.where(F.isnotnull("count")).select(*keyed.columns),
        _turn_order(),
        turns_per_part,
    )
    return (
        unsplit_turns.unionByName(split_turns)
        .repartition("conv_id", "part")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*turns.columns, "part")
    )


def render(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation in ``turns``, returning ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    A span has a zero-based ``start`` and a ``length`` in code points, and covers exactly the escaped text of one
    turn whose role is in ``loss_roles``. A conversation normally produces one row with a null ``part``. One with
    more than ``turns_per_part`` turns is split into parts of that size, which are rendered independently;
    concatenating their texts in ``part`` order gives the full conversation.

    Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. Duplicate rows are
    preserved. Null roles and texts become empty strings, texts are never truncated, and rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns_with_parts = _assign_parts(
        turns.select("conv_id", "turn", role, text), turns_per_part
    )
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role"), is_role=True),
        F.lit("\n"),
    )
    body = template.escape(F.col("text"))
    footer = f"{template.closing}\n"

    window = Window.partitionBy("conv_id", "part").orderBy(*_turn_order())
    end_offset = F.sum(F.length(header) + F.length(body) + len(footer)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct(
        (F.col("end") - len(footer) - F.length(body)).alias("start"),
        F.length(body).alias("length"),
    )
    is_loss_role = F.col("role").isin(*template.loss_roles)
    rendered_turn = F.struct(
        "end",
        F.concat(header, body, F.lit(footer)).alias("text"),
        F.when(is_loss_role, span).alias("span"),
    )
    return (
        turns_with_parts.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(rendered_turn)).alias("pieces"))
        .select(
            "conv_id",
            "part",
            F.array_join("pieces.text", "").alias("text"),
            F.array_compact("pieces.span").alias("loss_spans"),
        )
    )


def format_records(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    out_dir: str | None = None,
) -> DataFrame:
    """:func:`render` the :func:`~rallylab.llm.layouts.canonical_turns` of records of any of the ``layouts``."""
    return render(extract_canonical_turns(records, layouts, out_dir), template)


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` and the unescaped ``loss_text``, parsed solely from the output of :func:`render`."""

    def parse_turn(rendered_turn: Column) -> Column:
        header = F.substring_index(rendered_turn, "\n", 1)
        role = template.unescape(
            F.substr(header, F.lit(len(template.opening) + 1)), is_role=True
        )
        return F.struct(
            role.alias("role"),
            template.unescape(F.substr(rendered_turn, F.length(header) + 2)).alias(
                "text"
            ),
        )

    rendered_turns = F.array_remove(F.split("text", f"\\Q{template.closing}\\E\n"), "")
    span_texts = F.transform(
        "loss_spans", lambda span: F.substr("text", span["start"] + 1, span["length"])
    )
    return rendered.withColumns(
        {
            "turns": F.transform(rendered_turns, parse_turn),
            "loss_text": template.unescape(F.array_join(span_texts, "")),
        }
    )


def compute_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and loss text.

    Each turn is serialized as role, newline, text, newline. Digests of separate parts cannot be combined, so unlike
    :func:`render`, this collects a multi-part conversation in one task. All others are hashed before the shuffle.
    """
    is_unsplit = F.col("part").isNull()
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def aggregate_digest(text: Column) -> Column:
        parts = F.sort_array(
            F.collect_list(F.when(~is_unsplit, F.struct("part", text.alias("text"))))
        )
        return F.coalesce(
            F.max(F.when(is_unsplit, F.sha2(text, 256))),
            F.sha2(F.array_join(parts["text"], ""), 256),
        )

    return (
        parse_rendered(rendered, template)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            aggregate_digest(F.array_join(serialized_turns, "")).alias("turns_sha256"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            aggregate_digest(F.col("loss_text")).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
