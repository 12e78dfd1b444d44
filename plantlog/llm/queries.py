"""Predefined jobs that take (spark, data_dir) and read the `documents`, `labels` and `embeddings` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.llm.language_model import (
    score_documents,
    build_token_blocks,
    train_language_model,
)
from plantlog.llm.licenses import scan_licenses
from plantlog.llm.mixing import compute_damped_shares, mix_sources
from plantlog.llm.near_duplicates import cluster_near_duplicates
from plantlog.llm.neighbours import nearest_neighbours
from plantlog.llm.packing import pack_documents
from plantlog.llm.quality import fit_quality_model, quality_score
from plantlog.llm.repeats import remove_repeats
from plantlog.llm.token_files import read_token_files, write_token_files
from plantlog.llm.top_scores import top_inner_products
from plantlog.scratch import scratch_path
from plantlog.session import tune

QUALITY_THRESHOLD = 0.7
QUERY_STRIDE = 50
RESULTS_PER_QUERY = 5
REPEAT_BYTES = 400
# A repeat counts as a passage once it reaches either threshold.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51
END_ID = 2
SEQUENCE_LENGTH = 1024
DOCUMENTS_PER_BLOCK = 4
# Notices for which `license_findings` also reports a separate count and positions.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# DuckDB SQL equivalent of `highest_inner_products`.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS grid FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.grid, other.grid)::BIGINT AS score
    FROM quantised asked JOIN quantised other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, tuning the Spark session as a side effect."""
    tune(spark)
    # The default Arrow batch of 10,000 texts uses a lot of JVM and Python memory for little speedup.
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "8m")
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the doc_id string modulo `n_folds` equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on `docs` and positive labels, holding out one of four folds, and return the score column."""
    is_training = ~in_fold(2, 4)
    return quality_score(
        fit_quality_model(
            docs.filter(is_training),
            labels.filter(is_training & (F.col("quality") == 1)),
        )
    )


def build_balanced_schedule(docs: DataFrame) -> DataFrame:
    """Build a mixing schedule that weights larger-than-average sources by the square root of their size."""
    shares = compute_damped_shares(docs, block_size=DOCUMENTS_PER_BLOCK)
    n_blocks = shares.agg(F.sum("share")).first()[0]
    return mix_sources(docs, shares, DOCUMENTS_PER_BLOCK, slots=n_blocks or 0)


def compute_piece_placements(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th vector, using multiprobe LSH."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        RESULTS_PER_QUERY,
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products of every 50th vector with the others, quantising to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        RESULTS_PER_QUERY,
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of at least 400 bytes, with a digest of the remaining text.

    A passage of over 50 words may fall below that threshold and be retained. `n_in_passages` counts the bytes in
    all repeated passages, whether or not they are removed.
    """
    docs = read_table(spark, data_dir, "documents")
    n_passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        docs, REPEAT_BYTES, passage_size=(PASSAGE_BYTES, PASSAGE_WORDS)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_in_passages"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences and resulting terms, with the positions of `BASE_NOTICES` matches."""
    base_findings = F.filter(
        "findings",
        lambda finding: (finding["kind"] == "notice")
        & finding["text"].isin(*BASE_NOTICES),
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_findings
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expression",
        "terms",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained on nine of ten folds."""
    blocks = build_token_blocks(
        read_table(spark, data_dir, "documents"), training=~in_fold(0, 10)
    )
    model = train_language_model(blocks)
    held_out = in_fold(0, 10).alias("held_out")
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_documents(blocks, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    folder = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_file("word_bpe_49k.json"),
        END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, release, deadline and slot in the balanced mixture, and whether it is included."""
    return build_balanced_schedule(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its training sequence and its offset in that sequence."""
    return compute_piece_placements(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, similarity 0.8) and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
