"""A positive-unlabelled (PU) quality classifier trained on trusted documents and raw web text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.batches import map_records
from plantlog.llm.corpus import text_bytes, materialize_table
from plantlog.llm.quality_model import (
    FEATURE_COUNT,
    QualityModel,
    fit_model,
    extract_text_features,
)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    sample_size: int = 10_000,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on (doc_id, text), using the ids in `trusted` as positive examples.

    Training uses at most `sample_size` trusted documents and an unlabelled sample of at most `sample_size`
    from all of `docs`. Sampling uses a seeded hash of the id, and only the features of the sampled texts
    are collected to the driver. `prior`, the fraction of good documents in `docs`, is estimated unless given.
    Rows with a null id are not sampled, and duplicate ids count once. With no trusted documents, the model
    scores everything 0.5.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, text_bytes())
    ids = texts.select("doc_id").dropna().distinct()

    def draw_sample(candidates: DataFrame, label: str) -> DataFrame:
        sample = candidates.orderBy(
            F.xxhash64(F.lit(seed), F.lit(label), "doc_id"), "doc_id"
        ).limit(sample_size)
        return sample.withColumn("sample", F.lit(label))

    def extract_features(records):
        return (
            (doc_id, label, extract_text_features(text))
            for doc_id, text, label in records
        )

    sampled_ids = draw_sample(
        ids.join(trusted.select(doc_id), "doc_id", "left_semi"), "trusted"
    ).union(draw_sample(ids, "unlabelled"))
    # Safe to broadcast: at most 2 * `sample_size` ids.
    sampled_texts = texts.join(
        F.broadcast(materialize_table(sampled_ids, "quality-sample")), "doc_id"
    )
    features = map_records(
        sampled_texts,
        extract_features,
        "doc_id long, sample string, signals array<float>",
    )
    table = (
        features.groupBy("sample", "doc_id")
        .agg(F.max("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    is_trusted = table["sample"].to_numpy() == "trusted"
    return fit_model(feature_matrix[is_trusted], feature_matrix[~is_trusted], prior)


def quality_score(model: QualityModel) -> Column:
    """Return a quality score from 0 to 1 for the full text in the `text` column. Null is scored as empty text.

    The score depends only on the text, so identical texts tie, and nulls, duplicates and other columns do not affect it.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array(
            [extract_text_features(text.as_py()) for text in texts]
        ).reshape(-1, FEATURE_COUNT)
        return pa.array(model.score(features))

    return score(text_bytes())
