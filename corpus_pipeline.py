"""From raw documents to token ids for language-model training.

Each stage gets the documents that the stage before it kept. ``run`` writes every stage's
result to the shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from embag.llm import decontaminate, language_id, personal_data, sentencepieces, simhash
from embag.llm.inputs import input_table
from embag.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no language of the corpus."""
    return language_id.drop_unknown_language(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, input_table(spark, data_dir, "benchmark", "item_id", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return sentencepieces.encode_documents(docs, sentencepieces.default_model_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = input_table(spark, data_dir, "documents", "*")
    folder = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
