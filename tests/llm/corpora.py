"""Helpers for building small test corpora. All text, including the toxic words, is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
TOXIC_WORDS = ("zzgrub", "zzgrot", "zzgrim", "zzgrax")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint component_id score rank query_id size taken copies sources id vector shard length key row copy draw "
    "label evidence host path keep predicted windows part end count start n_tokens token_ids record layout _salt"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo el an be du fé gü".split()


def table(spark, rows, schema, clashing=False):
    """Create a DataFrame from tuples. If ``clashing`` is set, add extra columns to test for name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if clashing and name not in schema.names
    ]
    return df.select("*", *extra_cols)


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(
        word + "." * (chance.random() < 0.1) for word in words(chance, count)
    ).capitalize()


def spam(chance: random.Random, count: int) -> str:
    return " ".join(f"{word.upper()}!!!" for word in words(chance, 5) * (count // 5))


def abusive(chance: random.Random, count: int) -> str:
    tokens = prose(chance, count).split()
    tokens.insert(chance.randint(0, count), chance.choice(TOXIC_WORDS))
    return " ".join(tokens)


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
