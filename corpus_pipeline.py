"""Build a training packing plan from raw documents: filter, deduplicate, redact PII, mix and pack.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory.
Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.jaccard_join import drop_near_duplicates
from pledgeline.llm.mixing import (
    TARGET_WEIGHTS,
    Mixture,
    fit_language_quality_classifier,
    mix_domains,
)
from pledgeline.llm.packing import build_packing_plan
from pledgeline.llm.pii import sanitise
from pledgeline.llm.steps import read, store
from pledgeline.llm.toxicity import drop_toxic, fit_toxicity

# Oversampling would undo the deduplication, so it is disabled and the scarcest domain limits the token budget.
MIXTURE = Mixture(TARGET_WEIGHTS, budget=None, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it, then recompute `n_chars`."""
    return sanitise(docs).withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to match each domain's target token share."""
    return mix_domains(
        docs,
        fit_language_quality_classifier(docs, read(spark, sf_dir, "labels")),
        MIXTURE,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
