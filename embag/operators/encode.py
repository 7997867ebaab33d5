"""Dictionary lookups: tokens to word ids, labels to class ids and back.

The dictionaries are small by construction (the vocabulary is capped, the label index
is the class set). Labels are looked up by broadcast hash joins. Tokens are looked up where
they are: the tokens of an Arrow batch lie in one flat array, which a hash index of the
vocabulary turns into ids in one call, so no token is exploded, joined or regrouped. Only a
vocabulary without a bound that fits in a task's memory is joined instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embag.functions.ngrams import bigram_hash, pad_truncate, trigram_hash
from embag.functions.text import rstrip_ws, tokenize
from embag.operators.vocab import UNK_ID
from embag.session import DEFAULT_BROADCAST_LIMIT, broadcast_if_small

# Rough width in bytes of one vocabulary row on the broadcast side.
_VOCAB_ROW_BYTES = 64
_LABEL_ROW_BYTES = 64


def vocabulary_index(vocab: DataFrame):
    """An Arrow function from token arrays to arrays of word ids; unknown tokens get 1 and
    null arrays stay null. The vocabulary is collected once and broadcast."""
    table = vocab.select("word", F.col("word_id").cast("bigint")).toArrow().combine_chunks()
    known = vocab.sparkSession.sparkContext.broadcast((table.column(0).combine_chunks(), table.column(1).combine_chunks()))

    @F.arrow_udf("array<bigint>")
    def ids(tokens: pa.Array) -> pa.Array:
        words, word_ids = known.value
        found = pc.fill_null(word_ids.take(pc.index_in(tokens.flatten(), value_set=words)), UNK_ID)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(tokens.value_lengths(), 0).to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), found, mask=tokens.is_null())

    return ids


def encode_tokens(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens", key: str = "row_id",
                  max_len: int | None = None, vocab_size: int | None = None, out_col: str = "word_ids") -> DataFrame:
    """Add ``out_col``: the id of each token in order (unknown tokens get 1).

    With ``max_len`` only the first ``max_len`` tokens are looked up. ``vocab_size`` is the
    cap the vocabulary was built with; it proves that the index fits in a task's memory.
    """
    tokens = F.col(tokens_col)
    if max_len is not None:
        tokens = F.slice(tokens, 1, max_len)
    if vocab_size is not None and vocab_size * _VOCAB_ROW_BYTES <= DEFAULT_BROADCAST_LIMIT:
        return df.withColumn(out_col, F.coalesce(vocabulary_index(vocab)(tokens), F.array().cast("array<bigint>")))
    occ = df.select(key, F.posexplode(tokens).alias("__tpos", "word"))
    v = broadcast_if_small(vocab.select("word", "word_id"), vocab_size, _VOCAB_ROW_BYTES)
    looked = occ.join(v, "word", "left").select(
        key, "__tpos", F.coalesce("word_id", F.lit(UNK_ID).cast("bigint")).alias("__id")
    )
    grouped = looked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("__tpos", "__id"))).alias("__pairs"))
    ids = grouped.select(key, F.transform("__pairs", lambda p: p["__id"]).alias(out_col))
    rest = df.drop(out_col)
    return rest.join(ids, key, "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.array().cast("array<bigint>"))
    )


def encode_texts(df: DataFrame, vocab: DataFrame, text_col: str = "text", key: str = "row_id",
                 max_len: int | None = None, vocab_size: int | None = None) -> DataFrame:
    """Tokenize on single spaces, then :func:`encode_tokens`."""
    return encode_tokens(df.withColumn("tokens", tokenize(text_col)), vocab, "tokens", key, max_len, vocab_size)


def add_ngram_features(df: DataFrame, ids_col: str = "word_ids", max_len: int = 32,
                       ngram_size: int = 200000) -> DataFrame:
    """Pad/cut ``ids_col`` to ``max_len`` and add both n-gram hash arrays."""
    padded = df.withColumn(ids_col, pad_truncate(ids_col, max_len))
    return padded.withColumn("bigram_ids", bigram_hash(ids_col, ngram_size)).withColumn(
        "trigram_ids", trigram_hash(ids_col, ngram_size)
    )


def read_label_list(label_list: DataFrame) -> DataFrame:
    """``(label_id, label)`` of a supplied label file: trailing whitespace stripped,
    id = 0-based line number."""
    return label_list.select(F.col("label_pos").cast("bigint").alias("label_id"), rstrip_ws("label").alias("label"))


def encode_labels(df: DataFrame, labels: DataFrame, label_col: str = "label", on_unknown: str = "zero",
                  max_labels: int | None = None) -> DataFrame:
    """Add ``label_id`` (exact match) and ``unknown``.

    ``on_unknown='zero'`` maps unknown labels to class 0; ``'error'`` fails the job when any
    label is unknown (used when training or evaluating, where class 0 would be wrong).
    """
    lab = broadcast_if_small(
        labels.select(F.col("label").alias("__label"), F.col("label_id").alias("__label_id")), max_labels, _LABEL_ROW_BYTES
    )
    out = df.join(lab, F.col(label_col) == F.col("__label"), "left")
    unknown = F.col("__label_id").isNull()
    if on_unknown == "error":
        label_id = F.when(unknown, F.raise_error(F.concat(F.lit("unknown label: "), F.col(label_col)))).otherwise(
            F.col("__label_id")
        )
    else:
        label_id = F.coalesce(F.col("__label_id"), F.lit(0).cast("bigint"))
    return out.withColumn("label_id", label_id.cast("bigint")).withColumn("unknown", unknown).drop("__label", "__label_id")


def decode_labels(df: DataFrame, labels: DataFrame, id_col: str = "label_id", out_col: str = "class",
                  max_labels: int | None = None) -> DataFrame:
    """Add ``out_col``: the label whose id is ``id_col`` (null for an id outside the list)."""
    lab = broadcast_if_small(
        labels.select(F.col("label_id").alias("__lid"), F.col("label").alias(out_col)), max_labels, _LABEL_ROW_BYTES
    )
    return df.join(lab, F.col(id_col) == F.col("__lid"), "left").drop("__lid")
