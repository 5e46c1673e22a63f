"""Size-limited samples of labelled texts for training the classifiers."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.llm.texts import sanitize_text
from rallylab.workspace import materialize

CLASSES = (0, 1)


@dataclass(frozen=True)
class SampleLimits:
    """Per-class row and byte limits for a training sample. Rows are sampled by a seeded hash."""

    rows: int = 2_000
    text_bytes: int = 6 << 20
    seed: int = 0


class LabelledSample(NamedTuple):
    """Distinct ``texts`` with their ``labels``, and the document count per class before sampling."""

    texts: pa.Array
    labels: np.ndarray
    totals: tuple[int, int]

    def has_both_labels(self) -> bool:
        return len(np.unique(self.labels)) == len(CLASSES)

    def base_rate(self) -> float:
        """Return the Laplace-smoothed positive rate over all labelled documents, or 0.5 if there are none."""
        return (self.totals[1] + 1) / (sum(self.totals) + 2)


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str,
    text_col: str,
) -> LabelledSample:
    """Sample untruncated texts from ``docs`` with their labels, independently of partitioning and row order.

    Labels other than 0 and 1, null ids and empty texts are dropped. Rows are deduplicated, keeping the highest label.
    """
    texts = docs.select(F.col(id_col).alias("id"), sanitize_text(text_col))
    raw_labels = labels.select(F.col(id_col), F.col(label_col).cast("int")).toDF(
        "id", "label"
    )
    valid_labels = (
        raw_labels.where(F.col("label").isin(*CLASSES))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(texts, "id", "semi").withColumn(
            "draw", F.xxhash64(F.lit(limits.seed), "id")
        )
    )
    totals = valid_labels.agg(
        *[F.count_if(F.col("label") == label) for label in CLASSES]
    ).first()

    def sample_per_class(df: DataFrame, *tiebreakers: str) -> DataFrame:
        class_samples = [
            df.where(F.col("label") == label)
            .orderBy("draw", *tiebreakers)
            .limit(limits.rows)
            for label in CLASSES
        ]
        return class_samples[0].union(class_samples[1])

    sampled = texts.join(F.broadcast(sample_per_class(valid_labels, "id")), "id").where(
        F.col("text") != ""
    )
    deduplicated = sampled.groupBy("text").agg(
        F.max("label").alias("label"), F.min("draw").alias("draw")
    )
    deduplicated = materialize(deduplicated.withColumn("key", F.xxhash64("text")))

    sizes = deduplicated.select(
        "key", "label", "draw", F.octet_length("text").alias("bytes")
    )
    remaining_bytes = dict.fromkeys(CLASSES, limits.text_bytes)
    keys = []
    for row in sorted(
        sample_per_class(sizes, "key").collect(), key=lambda row: (row.draw, row.key)
    ):
        if row.bytes <= remaining_bytes[row.label]:
            remaining_bytes[row.label] -= row.bytes
            keys.append(row.key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    table = deduplicated.join(F.broadcast(keys_df), "key").toArrow().sort_by("key")
    return LabelledSample(
        table["text"].combine_chunks(), table["label"].to_numpy(), tuple(totals)
    )
