"""Jobs that run the corpus operators on the ``documents``, ``labels``, ``embeddings`` and ``conversations`` tables."""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.llm import (
    approximation_files,
    archive_parts,
    bpe,
    chat,
    derivatives,
    layouts,
    mixing,
    negatives,
    packing,
    quality,
    repair,
    simhash,
    token_files,
    toxicity,
    vantage_trees,
    warc,
)
from rallylab.llm.pieces import resolve_tokenizer_path
from rallylab.sources.catalog import table_path
from rallylab.sources.tables import VersionedFolder, publish
from rallylab.workspace import run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5

# Brute-force DuckDB reference query for top_inner_products.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the holdout fold: the fifth of the documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the labels that are not held out."""
    return read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels").where(
        ~is_held_out()
    )


def _load_or_fit_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    fit: Callable,
    load: Callable,
):
    """Load the model from ``model_dir`` if one exists. Otherwise fit one, and save it if ``model_dir`` is set."""
    if model_dir and VersionedFolder(spark, model_dir).versions():
        return load(spark, model_dir)
    model = fit(*load_training_data(spark, data_dir))
    if model_dir:
        model.save(spark, model_dir)
    return model


def document_site_columns() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so source and language are used as proxies."""
    return F.col("source"), F.col("lang")


def cycled_weights(sources: list[mixing.Source]) -> mixing.Weights:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def with_token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.withColumns(
        {
            "ids_sha256": F.sha2("packed_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours by cosine for each embedding whose id is divisible by ``every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return vantage_trees.nearest(
        vantage_trees.build_index(vectors),
        vectors.where(F.col("vec_id") % every == 0),
        k,
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20, scale: int = 64
) -> DataFrame:
    """Find the exact top ``k`` fixed-point inner products for each embedding whose id is divisible by ``every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", approximation_files.fixed_point("embedding", scale).alias("embedding")
    )
    index = approximation_files.build_index(vectors)
    return approximation_files.top_products(
        index, vectors.where(F.col("vec_id") % every == 0), k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it.

    The first run with a ``model_dir`` saves its model there. Later runs reuse that model and need no labels.
    """
    model = _load_or_fit_model(
        spark, data_dir, model_dir, quality.fit, quality.QualityModel.load
    )
    scored = quality.classify(
        read_corpus(spark, data_dir), model, *document_site_columns()
    )
    site_cols = "host", "path", "host_rate", "path_rate"
    return scored.select(
        "doc_id",
        "keep",
        "score",
        "text_score",
        *site_cols,
        is_held_out().alias("held_out"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document's toxicity, and flag the documents held out from training.

    The first run with a ``model_dir`` saves its model there. Later runs reuse that model and need no labels.
    """
    model = _load_or_fit_model(
        spark, data_dir, model_dir, toxicity.fit, toxicity.ToxicityModel.load
    )
    scored = toxicity.classify(read_corpus(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "windows"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return with_token_digests(encoded).drop("packed_ids", "decoded")


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    manifest = token_files.write_tokens(
        read_corpus(spark, data_dir), tokenizer, run_folder(spark, out_dir), END_ID
    )
    stored = token_files.read_tokens(manifest, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _load_document_pieces(
    spark: SparkSession, data_dir: str, capacity: int, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return packing.split_documents(
        read_corpus(spark, data_dir), tokenizer, END_ID, capacity
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document piece's checksum and its position in a sequence of at most ``capacity`` tokens."""
    pieces = _load_document_pieces(spark, data_dir, capacity, tokenizer_dir)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    capacity: int = packing.SEQUENCE_CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into sequences of at most ``capacity`` tokens, and save them with their boundaries."""
    packed = packing.pack_pieces(
        _load_document_pieces(spark, data_dir, capacity, tokenizer_dir), capacity
    )
    return publish(
        packing.assemble_sequences(packed), f"{run_folder(spark, out_dir)}/sequences"
    )


def mine_triplets(vectors: DataFrame, every: int = 100, scale: int = 256) -> DataFrame:
    """Mine hard negatives from labelled embeddings in fixed point, for anchors whose id is divisible by ``every``."""
    quantized = vectors.select(
        "vec_id",
        "label",
        approximation_files.fixed_point("embedding", scale).alias("embedding"),
    )
    return negatives.mine(quantized, quantized.where(F.col("vec_id") % every == 0))


def hard_negatives(
    spark: SparkSession, data_dir: str, every: int = 100, scale: int = 256
) -> DataFrame:
    """Return each anchor's nearest positives (same label) and the negatives that score just below them."""
    return mine_triplets(read_corpus(spark, data_dir, "embeddings"), every, scale)


def repair_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all conversations with alternating roles and without blank or duplicate turns, and report the edits."""
    repaired = repair.repair(read_corpus(spark, data_dir, "conversations"))
    return repair.build_repair_report(
        publish(repaired, f"{run_folder(spark, out_dir)}/conversations")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by ``SOURCE_WEIGHTS``, and return each document's sampled word count with its source's target."""
    mixture = mixing.mix(read_corpus(spark, data_dir), cycled_weights)
    return mixture.documents.join(
        F.broadcast(mixture.sources), F.col("sources") == F.array("source")
    ).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def format_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Format each conversation as training text with loss spans, and quarantine records with unknown layouts."""
    records = layouts.to_variant_records(read_corpus(spark, data_dir, "conversations"))
    return chat.format_records(records, out_dir=out_dir)


def derive_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_inflated_bytes: int = 0,
    part_bytes: int = archive_parts.PART_BYTES,
) -> DataFrame:
    """Derive metadata and text records from the web archives in ``data_dir``, and write and list the new archives.

    Records that could not be fully read are reported in the ``damage`` table. Text extraction is skipped for pages
    that decompress to more than ``max_inflated_bytes`` (0 disables the limit). Archives larger than ``part_bytes``
    are split across tasks.
    """
    parts = archive_parts.split_archives(
        warc.list_archives(spark, data_dir), part_bytes
    )
    records = archive_parts.read_parts(parts)
    run_dir = run_folder(spark, out_dir)
    publish(warc.get_record_errors(records), f"{run_dir}/damage")
    derived = derivatives.derive_records(
        records, error_col="error", max_inflated_bytes=max_inflated_bytes
    )
    return warc.write_archives(derived, run_dir)


JOBS = (
    near_duplicate_groups,
    nearest_neighbours,
    top_inner_products,
    quality_scores,
    toxicity_scores,
    token_digests,
    export_tokens,
    packing_plan,
    pack_sequences,
    hard_negatives,
    repair_conversations,
    source_mixture,
    format_conversations,
    derive_archives,
)
