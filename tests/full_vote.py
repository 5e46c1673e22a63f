"""Reference prediction over all trees of a model, computed by summing MLlib's raw predictions per sub-forest."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from rallylab import rules


def predict_with_all_trees(
    model: PipelineModel, features: DataFrame
) -> list[tuple[Row, str]]:
    _, assembler, forest = model.stages
    raw_prediction_cols = [
        sub_forest.getRawPredictionCol() for sub_forest in forest.parts
    ]
    rows = PipelineModel([assembler, *forest.parts]).transform(features).collect()
    return [
        (
            row,
            rules.COMMANDS[
                sum(row[name].toArray() for name in raw_prediction_cols).argmax()
            ],
        )
        for row in rows
    ]
