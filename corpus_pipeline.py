"""Pipeline from raw documents to training tokens: quality and toxicity filters, deduplication, mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The classifiers are
trained on the ``documents`` and ``labels`` tables in ``sf_dir``. All stages but the last preserve the schema of
``docs``, including any extra columns. Rows are identified by id, text, source and language, so null and duplicate
ids need no special handling. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallylab.llm import bpe, mixing, quality, queries, simhash, toxicity
from rallylab.llm.pieces import resolve_tokenizer_path
from rallylab.sources import files
from rallylab.sources.catalog import table_path
from rallylab.sources.tables import VersionedFolder, read_published
from rallylab.workspace import run_folder


def _with_dedup_key(docs: DataFrame) -> DataFrame:
    """Return each record as a ``row`` struct, with the operators' input columns and a dedup ``key`` that sorts by id."""
    input_cols = ("text", "source", "lang")
    nested_df = docs.select(F.struct("*").alias("row"), *input_cols)
    unsigned_id = F.col("row.doc_id").cast("long").bitwiseXOR(-(1 << 63))
    id_prefix = F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("null"))
    return nested_df.withColumn(
        "key", F.concat(id_prefix, F.hex(F.xxhash64(*input_cols)))
    )


def _deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).where("copy = 1")


def _filter_accepted(keyed_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    return keyed_df.join(
        accepted_df.select(F.col("doc_id").alias("key")), "key", "semi"
    ).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows the quality classifier accepts. Null or wordless texts are dropped; duplicates get the same result."""
    keyed_df = _with_dedup_key(docs)
    model = quality.fit(*queries.load_training_data(spark, sf_dir))
    return _filter_accepted(
        keyed_df,
        quality.classify(
            keyed_df, model, *queries.document_site_columns(), id_col="key"
        ).where("keep"),
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain any toxic window. Null and empty texts are kept; duplicates get the same result."""
    model = toxicity.fit(*queries.load_training_data(spark, sf_dir))
    return docs.where(toxicity.toxicity_score(spark, model) < toxicity.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates. Texts without words form one group."""
    keyed_df = _with_dedup_key(docs)
    components_df = simhash.near_duplicates(
        keyed_df, shingle_words=4, max_distance=4, id_col="key"
    )
    return _filter_accepted(
        _deduplicate_by_key(keyed_df),
        components_df.where(F.col("doc_id") == F.col("component_id")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, up to three copies each. Null counts as a source; wordless texts are dropped."""
    keyed_df = _with_dedup_key(docs)
    sampled_df = mixing.mix(
        keyed_df, queries.cycled_weights, id_col="key"
    ).documents.where("copies > 0")
    copies_df = sampled_df.select(
        F.col("doc_id").alias("key"), F.explode(F.sequence(F.lit(1), "copies"))
    )
    return _deduplicate_by_key(keyed_df).join(copies_df, "key").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``packed_ids`` and digests of the token ids and decoded text.

    Null text is treated as empty.
    """
    return queries.with_token_digests(
        bpe.round_trip(docs, resolve_tokenizer_path(queries.WORD_TOKENIZER))
    ).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back for the next.

    A rerun with the same ``out_dir`` resumes after the last stage that completed for the same input.
    """
    docs = queries.read_corpus(spark, sf_dir)
    run_dir = run_folder(spark, out_dir)
    marker = "_INPUT_" + files.fingerprint(
        spark, *[table_path(sf_dir, name) for name in ("documents", "labels")]
    )
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{run_dir}/{name}")
        if not (
            stage_output.versions()
            and files.find(spark, stage_output.latest_path(), marker)
        ):
            files.touch(
                spark,
                f"{stage_output.commit(stage(spark, docs, sf_dir).write.parquet)}/{marker}",
            )
        docs = read_published(spark, stage_output.path)
    return docs
