"""An ensemble of MLlib random forests that uses staged soft voting with early exit.

Each tree gives each command between 0 and 1 votes. Once a command leads by more than the number of remaining trees,
the prediction is final and later stages skip the row. All stages run in one pass without a shuffle: each sub-forest is
applied by MLlib's own ``transform``, inside a condition that Spark evaluates only for undecided rows.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.commands import command_from_index
from rallylab.functions.court import is_live
from rallylab.operators.relational import with_columns_evaluated_once
from rallylab.workspace import run_concurrently, small_job_concurrency

_LABELS = range(len(rules.COMMANDS))
# Small sub-forests are grouped so that a stage has at least this fraction of the trees.
STAGE_FRACTION = 0.1
VOTE_TOLERANCE = 1e-6


def _begin_stage(df: DataFrame, is_undecided: Column) -> DataFrame:
    """Flag undecided rows in ``_open`` and add an optimization barrier so that Catalyst cannot merge the stages.

    The sort preserves row order. It forces a task to finish one stage for all its rows before starting the next, which
    keeps the active trees in the CPU cache. Streaming DataFrames cannot be sorted.
    """
    if df.isStreaming:
        return with_columns_evaluated_once(df, _open=is_undecided)
    return df.withColumn("_open", is_undecided).sortWithinPartitions(
        F.monotonically_increasing_id()
    )


class Forest(Model, MLReadable, MLWritable):
    """Base model that predicts ``command`` from the ``features`` vector and counts the trees used in ``trees_walked``.

    Ties go to the command that comes first in ``rules.COMMANDS``. Rows with a ``status`` that ends a round get
    RESET without being scored.
    """

    @abstractmethod
    def importances(self) -> list[float]:
        """Return each feature's normalized impurity decrease, averaged over all trees."""

    @abstractmethod
    def vote(self, df: DataFrame, should_score: Column) -> DataFrame:
        """Predict a command for the rows where ``should_score`` is true. Other rows get a null command."""

    def vote_on_frames(self, df: DataFrame, should_score: Column) -> DataFrame:
        """Same as :meth:`vote`, for input in which consecutive rows are often duplicates."""
        return self.vote(df, should_score)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions_df = self.vote_on_frames(
            dataset, is_live() if "status" in dataset.columns else F.lit(True)
        )
        return predictions_df.fillna({"command": rules.RESET})


class VotingForest(Forest):
    """An ensemble whose ``parts`` are MLlib random forests."""

    def __init__(self, parts: Sequence[RandomForestClassificationModel]):
        super().__init__()
        self.parts = [
            part.setRawPredictionCol(f"_ballot{index}")
            .setProbabilityCol("")
            .setPredictionCol("")
            for index, part in enumerate(parts)
        ]
        self._sizes = [part.getNumTrees for part in parts]

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return [tree for part in self.parts for tree in part.trees]

    def importances(self) -> list[float]:
        total = sum(
            size * part.featureImportances.toArray()
            for part, size in zip(self.parts, self._sizes)
        )
        return (total / (total.sum() or 1)).tolist()

    def _stages(self) -> list[list[int]]:
        stages = [[]]
        for index in range(len(self.parts)):
            if self._trees_in(stages[-1]) >= STAGE_FRACTION * sum(self._sizes):
                stages.append([])
            stages[-1].append(index)
        return stages

    def _trees_in(self, stage: Sequence[int]) -> int:
        return sum(self._sizes[index] for index in stage)

    def _ask(self, df: DataFrame, stage: Sequence[int]) -> DataFrame:
        """Add a stage's votes to the running totals of the rows flagged in ``_open``."""
        is_undecided = F.col("_open")
        votes = F.col("_votes")
        input_cols = df.columns
        for index in stage:
            df = self.parts[index].transform(df)
        stage_votes = F.when(
            is_undecided,
            F.array(*[vector_to_array(F.col(f"_ballot{index}")) for index in stage]),
        )
        vote_totals = [
            sum(
                (F.col("_ballots")[part][label] for part in range(len(stage))),
                votes[label],
            )
            for label in _LABELS
        ]
        updated_cols = {
            "_votes": F.when(is_undecided, F.array(*vote_totals)).otherwise(votes),
            "trees_walked": F.col("trees_walked")
            + F.when(is_undecided, self._trees_in(stage)).otherwise(0),
        }
        return (
            df.select(*input_cols, stage_votes.alias("_ballots"))
            .withColumns(updated_cols)
            .drop("_open", "_ballots")
        )

    def vote(self, df: DataFrame, should_score: Column) -> DataFrame:
        votes = F.col("_votes")
        trees_walked = F.col("trees_walked")
        trees_applied = 0
        margin = F.array_max(votes) - F.sort_array(votes, asc=False)[1]
        df = df.withColumns(
            {"_votes": F.lit([0.0 for _ in _LABELS]), "trees_walked": F.lit(0)}
        )
        for stage in self._stages():
            df = self._ask(_begin_stage(df, should_score), stage)
            trees_applied += self._trees_in(stage)
            should_score = (trees_walked == trees_applied) & (
                margin <= sum(self._sizes) - trees_applied + VOTE_TOLERANCE
            )
        prediction = command_from_index(F.array_position(votes, F.array_max(votes)) - 1)
        return df.withColumn("command", F.when(trees_walked > 0, prediction)).drop(
            "_votes"
        )

    def write(self) -> DefaultParamsWriter:
        return _VotingForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VotingForestReader(cls)


class _VotingForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        parts = self.instance.parts
        self.saveMetadata(self.instance, path, spark, {"parts": len(parts)})
        run_concurrently(
            spark,
            lambda index: parts[index].save(f"{path}/{index}"),
            range(len(parts)),
            small_job_concurrency(spark),
        )


class _VotingForestReader(DefaultParamsReader):
    def load(self, path: str) -> VotingForest:
        spark = self.sparkSession
        paths = [
            f"{path}/{index}"
            for index in range(self.loadMetadata(path, spark)["parts"])
        ]
        return VotingForest(
            run_concurrently(
                spark,
                RandomForestClassificationModel.load,
                paths,
                small_job_concurrency(spark),
            )
        )
