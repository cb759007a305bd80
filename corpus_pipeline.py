"""From raw documents to token files: five stages, each over all that the one
before it kept.

Run with ``run(spark, folder)``, where the folder holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import mixing, near_copies, phrase_index, token_files, toxicity
from mercato.llm.common import drop_staged, staged_tables
from mercato.session import job_dir, shared_dir

# Tables that the stage before staged for itself.
_before: list[str] = []


def pipeline_stage(function):
    """A stage that first deletes what the one before it staged on the way:
    its result is stored by then."""

    @functools.wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_staged(spark, _before)
        others = set(staged_tables())
        out = function(spark, docs, sf_dir)
        _before[:] = [t for t in staged_tables() if t not in others]
        return out

    return run_stage


@pipeline_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not rate as toxic."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.train(labelled, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


@pipeline_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


@pipeline_stage
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return phrase_index.without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@pipeline_stage
def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of scarce languages more often."""
    mixed = mixing.mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*docs.columns)


@pipeline_stage
def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as token files; returns where each one starts."""
    path = f"{shared_dir(spark)}/mercato/corpus"
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path, digest_only=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("language mix", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        path = f"{job_dir(spark, 'pipeline', sf_dir)}/{name.replace(' ', '_')}"
        function(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
