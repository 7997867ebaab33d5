"""Published versions stay whole, bundles keep their tokenizer, and only improvements are published."""

import datetime
import os

import pytest
from embag.operators.model import ModelSpec, fixture_weights
from embag.operators.tokenizers import WORDS, TextTokenizer
from embag.plans import model_jobs
from embag.sources.model_bundle import ModelBundle, load_model_bundle, save_model_bundle


def small_bundle(spark, n_words, tokenizer=None):
    spec = ModelSpec(n_words=n_words, n_classes=2, embed_dim=2, hidden_size=2, ngram_size=11, max_len=4)
    vocab = spark.createDataFrame([("[PAD]", 0), ("[UNK]", 1), ("今天", 2), ("下雨", 3)], "word string, word_id bigint")
    labels = spark.createDataFrame([(0, "dry"), (1, "wet")], "label_id bigint, label string")
    return ModelBundle(fixture_weights(spark, spec), vocab, labels, spec, tokenizer=tokenizer or TextTokenizer())


def test_bundles_bring_their_tokenizer(spark, tmp_path):
    dictionary = spark.createDataFrame([("今天", 5), ("下雨", 5)], "word string, freq bigint")
    stored = load_model_bundle(spark, save_model_bundle(small_bundle(spark, 5, TextTokenizer(WORDS, dictionary)), str(tmp_path / "words")))
    texts = spark.createDataFrame([("a", "今天下雨")], "path string, text string")
    assert stored.tokenizer.split(texts).first().tokens == ["今天", "下雨"]
    spaces = load_model_bundle(spark, save_model_bundle(small_bundle(spark, 5), str(tmp_path / "spaces")))
    assert spaces.tokenizer.split(texts).first().tokens == ["今天下雨"]
    # A caller can override the stored tokenizer.
    own, other = model_jobs.score_documents(texts, stored), model_jobs.score_documents(texts, stored, tokenizer=TextTokenizer())
    assert {r.Class for r in own.unionByName(other).collect()} <= {"dry", "wet"}
    with pytest.raises(ValueError, match="dictionary"):
        TextTokenizer(WORDS)


def test_scores_by_stored_tokenizer(spark, sf_tiny):
    found = model_jobs.score_by_bundle_tokenizer(spark, sf_tiny)
    plain = model_jobs.score_documents_job(spark, sf_tiny)
    spaces, words = (found.where(f"bundle = '{b}'").select("Filename", "Class") for b in ("spaces", "words"))
    assert spaces.exceptAll(plain).count() == plain.exceptAll(spaces).count() == 0
    assert words.count() == plain.count() and words.exceptAll(plain).count() > 0
