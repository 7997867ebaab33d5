"""Jobs that help decide about a model before it serves: which answers it would change,
which texts to label next, and how large its hashed n-gram tables should be."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.functions.logits import two_largest
from embag.functions.ngrams import bigram_hash, trigram_hash
from embag.operators import encode as enc
from embag.operators import model
from embag.operators import segment as seg
from embag.operators.scoring import logits_of, predict, text_features
from embag.plans import corpus_jobs as cj
from embag.plans.model_jobs import fixture_bundle
from embag.plans.request_jobs import parse_requests, seg_dictionary
from embag.session import cut_lineage
from embag.sources.model_bundle import ModelBundle
from embag.sources.tables import read_table

CANDIDATE_WORDS, CANDIDATE_LEN, CANDIDATE_BUCKETS = 5000, 16, 100000


def request_tokens(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(request_id, tokens)`` of the usable requests that have words."""
    sentences = parsed.where("ok").select("request_id", "input_sentence")
    return seg.segment(sentences, dictionary, "input_sentence").where(F.size("tokens") > 0).select("request_id", "tokens")


# Answers that a new model changes --------------------------------------------------------


def changed_answers(texts: DataFrame, serving: ModelBundle, candidate: ModelBundle) -> DataFrame:
    """``(serving, candidate, n, share)`` for each pair of answers that two bundles give to the same
    rows of ``texts`` (``request_id, tokens``); ``share`` is the pair's part of the serving answer.

    Each bundle encodes the tokens with its own vocabulary and settings. The first answer travels
    with its row through the second model, so the two need no join.
    """
    answered, kept = texts, ["request_id", "tokens"]
    for name, bundle in (("serving_id", serving), ("candidate_id", candidate)):
        spec = bundle.spec
        ids = enc.encode_tokens(answered, bundle.vocab, "tokens", "request_id", spec.max_len, vocab_size=spec.n_words)
        features = enc.add_ngram_features(ids, "word_ids", spec.max_len, spec.ngram_size)
        answered = predict(logits_of(features, bundle.model_source(), spec, kept)).select(*kept, F.col("pred").alias(name))
        kept = [*kept, name]
    # From here on there is at most one row per pair of classes.
    pairs = answered.groupBy("serving_id", "candidate_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("serving_id").agg(F.sum("n").alias("total"))
    named = enc.decode_labels(pairs.join(totals, "serving_id"), serving.labels, "serving_id", "serving", serving.spec.n_classes)
    named = enc.decode_labels(named, candidate.labels, "candidate_id", "candidate", candidate.spec.n_classes)
    return named.select("serving", "candidate", "n", (F.col("n") / F.col("total")).alias("share"))


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which answers to live requests a smaller candidate model would change, before it is published."""
    serving = fixture_bundle(spark, data_dir)
    spec = model.ModelSpec(CANDIDATE_WORDS, serving.spec.n_classes, serving.spec.embed_dim, serving.spec.hidden_size,
                           CANDIDATE_BUCKETS, CANDIDATE_LEN)
    vocab = cut_lineage(cj.corpus_vocab(spark, data_dir, CANDIDATE_WORDS))
    candidate = ModelBundle(model.fixture_weights(spark, spec), vocab, serving.labels, spec)
    return changed_answers(request_tokens(parse_requests(spark, data_dir), seg_dictionary(spark, data_dir)), serving, candidate)


# Texts to label next ---------------------------------------------------------------------


def least_certain(texts: DataFrame, labeled: DataFrame, bundle: ModelBundle, k: int) -> DataFrame:
    """The ``k`` distinct values of ``texts.text`` whose two largest logits are closest.

    ``(text, n_requests, category, runner_up, margin)``. Texts that ``labeled`` holds are left
    out. Ties go to the more frequent text, then to the lower one. Repeated texts are scored once.
    A model of fewer than two classes is never in doubt, and gives no rows.
    """
    counted = texts.groupBy("text").agg(F.count(F.lit(1)).alias("n_requests"))
    new = counted.join(labeled.select("text"), "text", "left_anti")
    # The count goes with the text as one key through featurizing and scoring.
    keyed = new.select(F.struct("text", "n_requests").alias("asked"), "text")
    scored = logits_of(text_features(keyed, bundle.vocab, bundle.spec, "asked"),
                       bundle.model_source(), bundle.spec, ["asked"])
    top = scored.where(F.size("logits") > 1).select("asked.*", two_largest("logits").alias("top"))
    top = top.withColumn("margin", F.col("top")[0]["value"] - F.col("top")[1]["value"])
    first = top.orderBy("margin", F.desc("n_requests"), "text").limit(k)
    first = first.select("text", "n_requests", "margin", F.col("top")[0]["place"].alias("first_id"), F.col("top")[1]["place"].alias("second_id"))
    named = enc.decode_labels(first, bundle.labels, "first_id", "category", bundle.spec.n_classes)
    named = enc.decode_labels(named, bundle.labels, "second_id", "runner_up", bundle.spec.n_classes)
    return named.select("text", "n_requests", "category", "runner_up", "margin")


def requests_to_label(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The request texts that the model is least sure about, as the next ones to label by hand."""
    tokens = request_tokens(parse_requests(spark, data_dir), seg_dictionary(spark, data_dir))
    texts = tokens.select(F.array_join("tokens", " ").alias("text"))
    return least_certain(texts, cj.corpus_table(spark, data_dir), fixture_bundle(spark, data_dir), k)


# Size of the n-gram tables ---------------------------------------------------------------


def hash_crowding(encoded: DataFrame, sizes: Sequence[int], max_len: int) -> DataFrame:
    """How full and how mixed the hashed n-gram tables get: ``(ngram_size, kind, n_contexts, n_buckets, mixed)``.

    ``encoded`` holds ``word_ids`` without padding; ``sizes`` are the table sizes to try.
    ``mixed`` is the share of positions whose bucket also serves another context. Contexts are
    counted once, before any size is tried, so the text is read and shuffled a single time.
    """
    ids, zero = F.slice("word_ids", 1, max_len), F.lit(0).cast("bigint")
    back = lambda i, k: F.coalesce(F.get(ids, i - k), zero)
    places = encoded.select(F.explode(F.transform(ids, lambda _, i: F.struct(back(i, 2).alias("two_back"), back(i, 1).alias("one_back")))).alias("at"))
    trigrams = cut_lineage(places.groupBy("at.two_back", "at.one_back").agg(F.count(F.lit(1)).alias("n")))
    bigrams = trigrams.groupBy("one_back").agg(F.sum("n").alias("n")).select(zero.alias("two_back"), "one_back", "n")
    here, size = F.array("two_back", "one_back", zero), F.col("ngram_size").cast("bigint")
    tried = F.explode(F.lit(list(sizes)).cast("array<int>")).alias("ngram_size")
    hashed = [contexts.select("*", tried).select("ngram_size", F.lit(kind).alias("kind"), F.get(hash_of(here, size), F.lit(2)).alias("bucket"), "n")
              for kind, contexts, hash_of in (("bigram", bigrams, bigram_hash), ("trigram", trigrams, trigram_hash))]
    buckets = hashed[0].unionByName(hashed[1]).groupBy("ngram_size", "kind", "bucket").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("n"))
    return buckets.groupBy("ngram_size", "kind").agg(
        F.sum("contexts").alias("n_contexts"), F.count(F.lit(1)).alias("n_buckets"),
        (F.sum(F.when(F.col("contexts") > 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("mixed"))


def ngram_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowding of the n-gram tables at every size that the training settings name."""
    encoded = enc.encode_texts(cj.corpus_table(spark, data_dir).select("text"), cj.corpus_vocab(spark, data_dir),
                               max_len=cj.MAX_LEN, vocab_size=cj.VOCAB_SIZE)
    # Training settings are written by hand, a row each, so their sizes are few.
    sizes = read_table(spark, data_dir, "train_configs").where("ngram_size > 0").select("ngram_size").distinct().collect()
    return hash_crowding(encoded, [r.ngram_size for r in sizes], cj.MAX_LEN)
