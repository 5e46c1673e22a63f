"""Tests for chat layout detection and template rendering. All conversations are synthetic."""

import hashlib
import json
import random
from itertools import groupby

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rallylab.llm import chat, layouts
from rallylab.sources.tables import read_published
from tests.llm.corpora import sorted_tuples, get_executed_plan, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    ({"prompt": "q", "completion": "a", "meta": {"tags": [{"x": 1}]}}, EXCHANGE),
    (
        {
            "completion": "a",
            "prompt": "q",
            "meta": {"tags": [{"x": "other"}, {"x": None}]},
        },
        EXCHANGE,
    ),
    ({"system": "s", "question": "q", "answer": "a"}, [("system", "s"), *EXCHANGE]),
    ({"instruction": "q", "input": "", "output": "a", "text": "ignored"}, EXCHANGE),
    (
        {"instruction": "q", "context": "c", "response": None},
        [("user", "q\n\nc"), ("assistant", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "prompt": "p",
            "messages": [{"role": "tool", "content": [{"text": "x"}, {"text": "y"}]}],
        },
        [("tool", "xy")],
    ),
    ({"messages": [{"role": "user"}, {"content": "x"}]}, [("user", ""), ("", "x")]),
    ({"deep": {"prompt": "q", "completion": "a"}}, []),
    ([1, 2], []),
]


def test_detects_layout_from_schema_fingerprint(spark):
    rows = [*enumerate([*(json.dumps(record) for record, _ in RECORDS), "{cut", None])]
    records = layouts.to_variant_records(
        table(spark, rows, "conv_id bigint, line string", clashing=True),
        record_col="line",
    )

    turns = sorted(layouts.extract_canonical_turns(records).collect())
    profiles = layouts.profile_schemas(records).collect()

    for conv_id, (_, expected) in enumerate(RECORDS):
        assert [
            (row.role, row.text) for row in turns if row.conv_id == conv_id
        ] == expected
    [profile] = [row for row in profiles if row.layout == "prompt_completion"]
    assert profile.records == 2
    assert profile.paths == [
        "$.completion",
        "$.meta",
        "$.meta.tags",
        "$.meta.tags[]",
        "$.prompt",
    ]
    assert sum(row.records for row in profiles if row.layout is None) == 4


def test_drops_columns_unsupported_by_variant(spark):
    unsupported_cols = (
        "map(1, 'x') AS numbered",
        "INTERVAL 1 DAY AS pause",
        "NULL AS nothing",
        "1 AS twice",
        "2 AS twice",
    )
    messages_expr = (
        "array(struct('user' AS role, 'q' AS content, map(1, 2) AS scores)) AS messages"
    )
    df = spark.range(1).selectExpr(
        "id AS conv_id",
        messages_expr,
        "array(map(1, 2)) AS `Messages.x`",
        *unsupported_cols,
    )
    records = layouts.to_variant_records(
        df.withColumn("embedding", array_to_vector(F.array(F.lit(0.5))))
    )
    assert [row.text for row in chat.format_records(records).collect()] == [
        "<turn>user\nq</turn>\n"
    ]


def test_unknown_layouts_are_counted_and_quarantined(spark, tmp_path, caplog):
    valid_df = table(spark, [(1, 0, "user", "q")], TURNS_SCHEMA)
    misnamed_df = table(
        spark, [(2, 0, "user", "q"), (2, 1, "assistant", "a")], TURNS_SCHEMA
    ).withColumnRenamed("text", "Text")

    def format_and_read_quarantine(records):
        formatted = chat.format_records(records, out_dir=str(tmp_path)).collect()
        quarantine_df = read_published(spark, f"{tmp_path}/quarantine").selectExpr(
            "variant_get(record, '$.Text', 'string')"
        )
        return [row.conv_id for row in formatted], sorted(
            text for (text,) in quarantine_df.collect()
        )

    assert format_and_read_quarantine(
        layouts.to_variant_records(valid_df).union(
            layouts.to_variant_records(misnamed_df)
        )
    ) == ([1], ["a", "q"])
    assert format_and_read_quarantine(layouts.to_variant_records(valid_df)) == ([1], [])
    assert (
        caplog.text.count("2 chat records fit no layout")
        == caplog.text.count("fit no layout")
        == 1
    )


def test_formats_typed_rows_with_custom_layout_and_template(spark):
    df = table(
        spark,
        [(1, {"ask": "<|end|>", "say": "é\\"})],
        "conv_id int, data struct<ask: string, say: string>",
    )
    layout = layouts.Layout(
        "own",
        [
            layouts.FixedRoleTurn("user", "data.ask"),
            layouts.FixedRoleTurn("assistant", "data.say"),
        ],
    )

    [row] = chat.format_records(
        layouts.to_variant_records(df), chat.ChatTemplate("<|go|>", "<|end|>"), [layout]
    ).collect()

    assert row.text == "<|go|>user\n\\2<|end|>\n<|go|>assistant\né\\0<|end|>\n"
    assert [tuple(span) for span in row.loss_spans] == [(37, 3)]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(12)
    fragments = [
        "\\",
        "\\1",
        "0",
        "2",
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<",
        "/turn>",
        "\n",
        "assistant",
        "😀",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None, "odd\nrole</turn>\\3"]
    rows = [
        (conv_id, turn, rng.choice(roles), random_text())
        for conv_id in (*range(40), None)
        for turn in range(4)
    ]
    rows += [
        (7, turn, rng.choice(roles), random_text()) for turn in (*range(-20, 90), None)
    ]
    return [
        *rows,
        rows[0],
        (1, None, "assistant", None),
        (2, 9, "assistant", "long " * 300_000),
    ]


def reference_digests(turns):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sorted(
        (str(conv_id), turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in turns
    )
    for conv_id, group in groupby(rows, lambda row: row[-1]):
        messages = [row[3:5] for row in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256_hex(loss_text)


def test_arbitrary_turns_round_trip_without_python_udfs(spark, turns):
    report = chat.compute_digests(
        chat.format_records(
            layouts.to_variant_records(table(spark, turns, TURNS_SCHEMA, clashing=True))
        )
    )
    assert sorted_tuples(row[:5] for row in report.collect()) == sorted_tuples(
        reference_digests(turns)
    )
    assert not any(
        keyword in get_executed_plan(report)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_long_conversation_is_rendered_in_parts(at_scale, turns):
    turns_df = table(at_scale, turns, TURNS_SCHEMA, clashing=True)
    parts_df = chat.render(turns_df, turns_per_part=10)

    parts = sorted(parts_df.where("conv_id = 7").collect(), key=lambda row: row.part)

    assert (
        len(parts) > 10
        and "".join(row.text for row in parts)
        == chat.render(turns_df).where("conv_id = 7").first().text
    )
    assert sorted_tuples(
        row[:5] for row in chat.compute_digests(parts_df).collect()
    ) == sorted_tuples(reference_digests(turns))


def test_part_size_limit_holds_for_tied_and_duplicate_turns(at_scale):
    turns = [(None, 0, "user", f"question {i}") for i in range(25)]
    turns += [(1, 5, "assistant", "again")] * 33 + [
        (1, None, "user", "last"),
        (1, -(1 << 63), "user", "first"),
    ]
    turns += [(2, 1 << i, "assistant", str(i)) for i in range(11)] + [
        (3, 0, "user", "fits")
    ] * 10

    parts_df = chat.render(
        table(at_scale, turns, TURNS_SCHEMA, clashing=True), turns_per_part=10
    )

    part_sizes = {None: [10, 10, 5], 1: [10, 10, 10, 5], 2: [10, 1]}
    expected = [
        (conv_id, *part)
        for conv_id, sizes in part_sizes.items()
        for part in enumerate(sizes)
    ] + [(3, None, 10)]
    actual = [
        (row.conv_id, row.part, len(row.turns))
        for row in chat.parse_rendered(parts_df).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert sorted_tuples(
        row[:5] for row in chat.compute_digests(parts_df).collect()
    ) == sorted_tuples(reference_digests(turns))


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="markers"):
        chat.ChatTemplate("###", "##")


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.compute_digests(
            chat.format_records(
                layouts.to_variant_records(table(spark, [], TURNS_SCHEMA))
            )
        ).collect()
        == []
    )
