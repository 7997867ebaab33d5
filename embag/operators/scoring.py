"""Scoring: texts to padded features, features to logits, logits to labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embag.functions.logits import argmax
from embag.functions.text import tokenize
from embag.operators import encode as enc
from embag.operators.model import MODEL_BROADCAST_LIMIT, ModelSpec, score_features, weights_to_numpy
from embag.operators.sliced_model import score_in_slices
from embag.sources.model_store import ModelSource


def text_features(df: DataFrame, vocab: DataFrame, spec: ModelSpec, key: str, text_col: str = "text",
                  tokens_col: str | None = None, vocab_size: int | None = None) -> DataFrame:
    """``key, word_ids, bigram_ids, trigram_ids`` for texts split on single spaces (or for a
    ready ``tokens_col``), with the model's ``max_len`` and ``ngram_size``."""
    if tokens_col is None:
        df = df.withColumn("tokens", tokenize(text_col))
        tokens_col = "tokens"
    ids = enc.encode_tokens(df.select(key, tokens_col), vocab, tokens_col, key, max_len=spec.max_len,
                            vocab_size=vocab_size or spec.n_words)
    return enc.add_ngram_features(ids, "word_ids", spec.max_len, spec.ngram_size).select(
        key, "word_ids", "bigram_ids", "trigram_ids"
    )


def logits_of(features: DataFrame, weights, spec: ModelSpec, keys: list[str],
              outputs: tuple[str, ...] = ("logits",), limit: int = MODEL_BROADCAST_LIMIT) -> DataFrame:
    """Forward pass. ``weights`` is a weight table (gathered and broadcast) or a model source
    that workers load from storage. A stored model above ``limit`` bytes is scored slice by slice."""
    if spec.nbytes() > limit:
        table = weights
        if isinstance(weights, ModelSource) and weights.weight_folder:
            table = features.sparkSession.read.parquet(weights.weight_folder)
        if isinstance(table, DataFrame):
            return score_in_slices(features, table, spec, keys, outputs, limit)
    if isinstance(weights, DataFrame):
        weights = weights_to_numpy(weights, spec)
    return score_features(features, weights, spec, keys, outputs)


def predict(logits_df: DataFrame, labels: DataFrame | None = None, n_classes: int | None = None,
            out_col: str = "class") -> DataFrame:
    """Add ``pred`` (lowest index among equal largest logits) and, with ``labels``, its label."""
    out = logits_df.withColumn("pred", argmax("logits"))
    if labels is not None:
        out = enc.decode_labels(out, labels, "pred", out_col, max_labels=n_classes)
    return out
