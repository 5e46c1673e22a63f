"""Effective-dated game rules, so that a single run can evaluate each match under the rules it was played with.

Each match is assigned a release index once, in its settings, and only that index is joined to its frames. Rule values
shared by all releases remain literals in the query plan; the others are looked up by index.
"""

from collections.abc import Iterable
from dataclasses import fields
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.rules import Rules

RELEASE = "release"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MIN_TIMESTAMP = datetime.min.replace(tzinfo=timezone.utc)
_RULE_FIELDS = tuple(field.name for field in fields(Rules))


class Release(NamedTuple):
    """A version of the rules that applies from ``effective_from`` (inclusive), or with no lower bound if that is None."""

    rule_version: str
    effective_from: datetime | None
    rules: Rules


class RuleBook:
    """Effective-dated releases. Matches that predate all releases use the earliest; undated matches use the latest."""

    def __init__(self, releases: Iterable[Release]):
        self.releases = sorted(
            releases, key=lambda release: release.effective_from or _MIN_TIMESTAMP
        )
        if not self.releases:
            raise ValueError("A rules table needs at least one version.")
        versions, dates, _ = zip(*self.releases)
        if (
            not all(versions)
            or len(set(versions)) < len(versions)
            or len(set(dates)) < len(dates)
        ):
            raise ValueError(
                "Every version needs a rule_version and an effective_from of its own."
            )

    @classmethod
    def from_table(cls, df: DataFrame) -> "RuleBook":
        """Build a rule book from one row per release: ``rule_version``, ``effective_from`` and any :class:`Rules` fields.

        Missing or null values default to the current rules. Dates without a time zone are interpreted as UTC.
        """
        if unknown_cols := set(df.columns) - {
            "rule_version",
            "effective_from",
            *_RULE_FIELDS,
        }:
            raise ValueError(
                f"The rules table has unknown columns: {', '.join(sorted(unknown_cols))}."
            )
        effective_from = F.col("effective_from")
        if dict(df.dtypes)["effective_from"] != "timestamp":
            has_timezone = effective_from.cast("string").rlike(
                r":\d\d(\.\d+)? ?(Z|UTC|[+-][\d:]+)$"
            )
            utc_string = F.concat(
                effective_from.cast("timestamp_ntz").cast("string"), F.lit("Z")
            )
            effective_from = (
                F.when(has_timezone, effective_from.cast("string"))
                .otherwise(utc_string)
                .cast("timestamp")
            )
        rule_cols = [name for name in _RULE_FIELDS if name in df.columns]
        releases_df = df.select(
            "rule_version",
            F.unix_micros(effective_from),
            *[F.col(name).cast("int") for name in rule_cols],
        )
        return cls(
            Release(
                version,
                None if micros is None else _EPOCH + timedelta(microseconds=micros),
                Rules(
                    **{
                        name: value
                        for name, value in zip(rule_cols, values)
                        if value is not None
                    }
                ),
            )
            for version, micros, *values in releases_df.collect()
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "RuleBook":
        """Read a ``.csv`` file with a header, a ``.jsonl`` file or, by default, Parquet. See :meth:`from_table`."""
        if path.endswith(".csv"):
            return cls.from_table(spark.read.csv(path, header=True, mode="FAILFAST"))
        if path.endswith(".jsonl"):
            return cls.from_table(spark.read.json(path, mode="FAILFAST"))
        return cls.from_table(spark.read.parquet(path))

    def date(self, settings: DataFrame) -> DataFrame:
        """Add the ``RELEASE`` column: the index of the release in effect when the match started."""
        cutover_micros = [
            (release.effective_from - _EPOCH) // timedelta(microseconds=1)
            for release in self.releases[1:]
        ]
        past_cutovers = F.filter(
            F.lit(cutover_micros).cast("array<bigint>"),
            lambda cutover: cutover <= F.unix_micros("started_at"),
        )
        return settings.withColumn(
            RELEASE, F.when(F.isnotnull("started_at"), F.size(past_cutovers))
        )

    def dated(self, settings: DataFrame, *names: str) -> tuple:
        """Return ``(settings, *names)``, adding ``RELEASE`` to both if requested or required by :meth:`rules`.

        With a single release, :meth:`rules` does not depend on match dates.
        """
        if len(self.releases) == 1 and RELEASE not in names:
            return settings, *names
        return self.date(settings), *dict.fromkeys([*names, RELEASE])

    def _by_release(self, values: list) -> Column:
        return F.coalesce(F.get(F.lit(values), RELEASE), F.lit(values[-1]))

    def version(self) -> Column:
        """Return each row's ``rule_version``, looked up by its ``RELEASE`` column."""
        return self._by_release(
            [release.rule_version for release in self.releases]
        ).alias("rule_version")

    def rules(self) -> Rules:
        """Return each row's rules. Values that differ between releases are looked up by its ``RELEASE`` column."""
        values_by_field = {
            name: [getattr(release.rules, name) for release in self.releases]
            for name in _RULE_FIELDS
        }
        return Rules(
            **{
                name: self._by_release(values) if len(set(values)) > 1 else values[0]
                for name, values in values_by_field.items()
            }
        )


CURRENT_RULE_BOOK = RuleBook([Release("current", None, Rules())])

# Sample rule book: an earlier release with larger paddles, followed by the current release.
SAMPLE_RULE_BOOK = RuleBook(
    [
        Release("earlier", None, Rules(paddle_width=50, paddle_height=30)),
        Release("current", datetime(2025, 3, 17, tzinfo=timezone.utc), Rules()),
    ]
)


def load_rule_book(
    spark: SparkSession, path: str | None, default: RuleBook = SAMPLE_RULE_BOOK
) -> RuleBook:
    return RuleBook.read(spark, path) if path else default


def load_rule_book_or_current(spark: SparkSession, path: str | None) -> RuleBook:
    return load_rule_book(spark, path, CURRENT_RULE_BOOK)
