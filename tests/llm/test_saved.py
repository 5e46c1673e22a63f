"""Saved models and indexes produce the same results when loaded in another run."""

import numpy as np
import pytest

from rallylab.llm import approximation_files, quality, queries, toxicity, vantage_trees
from tests.llm.corpora import sorted_tuples, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_saved_model_scores_unlabelled_corpus(spark, small_logs, tmp_path, job):
    unlabelled_dir = f"{tmp_path}/unlabelled"
    model_dir = f"{tmp_path}/model"
    queries.read_corpus(spark, small_logs).write.parquet(
        f"{unlabelled_dir}/documents.parquet"
    )

    def compute_scores(data_dir):
        return dict(job(spark, data_dir, model_dir).select("doc_id", "score").collect())

    expected = compute_scores(small_logs)
    assert (
        compute_scores(unlabelled_dir) == pytest.approx(expected, abs=1e-6)
        and len(set(expected.values())) > 100
    )


def test_load_rejects_missing_model_or_wrong_model_type(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been saved"):
        quality.QualityModel.load(spark, str(tmp_path))
    model = quality.QualityModel((0.25, -1.5), 0.125, 0.8)
    model.save(spark, str(tmp_path))
    assert quality.QualityModel.load(spark, str(tmp_path)) == model
    with pytest.raises(ValueError, match="holds a quality model"):
        toxicity.ToxicityModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "build, search, count",
    [
        (vantage_trees.build_index, vantage_trees.nearest, 200),
        (approximation_files.build_index, approximation_files.top_products, 200),
        (approximation_files.build_index, approximation_files.top_products, 0),
    ],
)
def test_reloaded_index_returns_same_results(spark, tmp_path, build, search, count):
    vectors_df = table(
        spark,
        enumerate(np.random.default_rng(8).integers(1, 99, (count, 6))),
        VECTORS_SCHEMA,
    )
    index = build(vectors_df)
    index.save(str(tmp_path))
    actual = search(type(index).load(spark, str(tmp_path)), vectors_df, 3).collect()
    assert (
        sorted_tuples(actual) == sorted_tuples(search(index, vectors_df, 3).collect())
        and len(actual) == 3 * count
    )
