"""Jobs that read raw recorder files from the data directory instead of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.learning import forests, reports
from rallylab.learning.features import FrameFeatures
from rallylab.learning.forests import Examples, ForestSettings
from rallylab.learning.store import ModelStore
from rallylab.operators.examples import BY_STATE, filter_live_frames
from rallylab.sources import files, growing_files, plain_csv
from rallylab.sources.tables import publish
from rallylab.sources.training_csv import paths_by_side
from rallylab.streaming.backfill import catch_up
from rallylab.streaming.growing_logs import GrowingLogIngestor
from rallylab.workspace import materialize, run_folder


def train_from_plain_csv(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train, save and evaluate one forest per side from CSV files that have headers but no match IDs.

    Reads ``csv_1p`` and ``csv_2p`` if given, otherwise the ``1P`` and ``2P`` subdirectories. Invalid lines and unusable
    files are quarantined in ``out_dir``. The train/validation split is keyed on the features, so duplicate examples
    never leak across splits. The ``states`` column counts such duplicates once.
    """
    default_paths = {
        side: path for side in rules.SIDES for path in files.find(spark, data_dir, side)
    }
    if not (paths := paths_by_side(csv_1p, csv_2p) or default_paths):
        raise FileNotFoundError(
            f"{data_dir} has no folder 1P or 2P, and no other files were named."
        )
    parsed = materialize(plain_csv.parse_files(spark, paths))
    publish(plain_csv.rejected(parsed), f"{run_folder(spark, out_dir)}/quarantine")
    labelled = filter_live_frames(plain_csv.accepted(parsed))
    dataset = Examples(
        labelled, features=FrameFeatures(blockerAsLogged=True), split_by=BY_STATE
    )

    store = ModelStore(spark, run_folder(spark, model_dir))
    store.save(forests.fit(dataset, forest))
    state_counts = dataset.rows.groupBy("side", "split").agg(
        F.count_distinct(*BY_STATE).alias("states")
    )
    report = reports.accuracy(dataset.rows, store.load_forests(), "side", "split").join(
        state_counts, ["side", "split"]
    )
    return report.select(
        "side", "split", "examples", "states", "majority_share", "accuracy"
    )


def stream_growing_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest lines appended to the observation logs since the last run, accounting for every line."""
    ingestor = GrowingLogIngestor(spark, run_folder(spark, out_dir))
    catch_up(ingestor.writer(growing_files.tail_files(spark, data_dir)).start())
    return ingestor.read()
