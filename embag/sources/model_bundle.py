"""Model bundles: everything needed to score with a model, in one folder.

Layout: ``weights/`` (Parquet rows ``tensor, row, vec``), ``label.txt``,
``word_to_index.json``, ``params.json`` (the model's dimensions and the feature
settings ``max_len`` and ``ngram_size``) and ``tokenizer/`` (its kind and dictionaries), so
scoring always splits and featurizes texts the way the model was trained.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from embag.operators.model import ModelSpec
from embag.operators.tokenizers import SPACES, TextTokenizer
from embag.sources.dictionaries import read_label_file, read_vocab_file, write_label_file, write_vocab_file

PARAMS_FILE = "params.json"
WEIGHTS_DIR = "weights"
TOKENIZER_DIR = "tokenizer"


@dataclass
class ModelBundle:
    weights: DataFrame
    vocab: DataFrame
    labels: DataFrame
    spec: ModelSpec
    # Folder of the stored weight table, when the bundle was loaded from storage.
    weights_path: str | None = None
    tokenizer: TextTokenizer = field(default_factory=TextTokenizer)
    # Folder of the arrays that ``weights`` reads, when the model was just trained.
    array_folder: str | None = None

    def model_source(self):
        """What scoring needs to load the weights: the stored table when there is one."""
        if self.weights_path is None:
            return self.weights
        from embag.sources.model_store import ModelSource

        return ModelSource(weight_folder=self.weights_path, shapes=self.spec.shapes())


def save_model_bundle(bundle: ModelBundle, folder: str) -> str:
    folder = folder.rstrip("/")
    spark = bundle.weights.sparkSession
    if bundle.array_folder is None:
        bundle.weights.select("tensor", "row", "vec").write.mode("overwrite").parquet(f"{folder}/{WEIGHTS_DIR}")
    else:
        from embag.operators.training import save_weights

        save_weights(spark, bundle.array_folder, bundle.spec, f"{folder}/{WEIGHTS_DIR}")
    write_label_file(bundle.labels, folder)
    write_vocab_file(bundle.vocab, folder)
    params = json.dumps(bundle.spec.to_dict(), sort_keys=True)
    spark.createDataFrame([(params,)], "value string").coalesce(1).write.mode("overwrite").text(f"{folder}/{PARAMS_FILE}")
    tables = bundle.tokenizer.tables()
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{TOKENIZER_DIR}/{name}")
    kind = json.dumps({"kind": bundle.tokenizer.kind, "tables": sorted(tables)})
    spark.createDataFrame([(kind,)], "value string").coalesce(1).write.mode("overwrite").text(f"{folder}/{TOKENIZER_DIR}/kind.json")
    return folder


def read_params(spark: SparkSession, folder: str) -> ModelSpec:
    text = spark.read.text(f"{folder.rstrip('/')}/{PARAMS_FILE}", wholetext=True).first()[0]
    return ModelSpec(**json.loads(text))


def read_tokenizer(spark: SparkSession, folder: str) -> TextTokenizer:
    """The tokenizer of the bundle at ``folder``; one without any was trained on texts split at spaces."""
    stored = read_existing_text(spark, f"{folder}/{TOKENIZER_DIR}/kind.json")
    found = json.loads(stored) if stored else {"kind": SPACES, "tables": []}
    return TextTokenizer(found["kind"], **{name: spark.read.parquet(f"{folder}/{TOKENIZER_DIR}/{name}") for name in found["tables"]})


def read_existing_text(spark: SparkSession, path: str) -> str | None:
    """The text stored at ``path``, or None if nothing is."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return None
    return spark.read.text(path, wholetext=True).first()[0]


def load_model_bundle(spark: SparkSession, folder: str) -> ModelBundle:
    folder = folder.rstrip("/")
    return ModelBundle(
        weights=spark.read.parquet(f"{folder}/{WEIGHTS_DIR}"),
        vocab=read_vocab_file(spark, f"{folder}/word_to_index.json"),
        labels=read_label_file(spark, f"{folder}/label.txt"),
        spec=read_params(spark, folder),
        weights_path=f"{folder}/{WEIGHTS_DIR}",
        tokenizer=read_tokenizer(spark, folder),
    )
