"""Jobs that score with a model: the closed-form fixture model (whose logits are exact,
so every scoring and evaluation step has a precise expected result), model bundles,
batch scoring of document folders and evaluation metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.operators import metrics, model
from embag.operators import split as split_ops
from embag.operators.scoring import logits_of, predict, text_features
from embag.operators.tokenizers import WORDS, TextTokenizer
from embag.plans import corpus_jobs as cj
from embag.session import cut_lineage, job_dir, stable_key
from embag.sources.corpus import with_file_order
from embag.sources.model_bundle import ModelBundle, load_model_bundle, save_model_bundle
from embag.sources.tables import read_table, table_path
from embag.sources.text_files import documents_from_files

FIXTURE_WORDS = 10000
FIXTURE_DIM = 8
FIXTURE_HIDDEN = 8


def fixture_bundle(spark: SparkSession, data_dir: str) -> ModelBundle:
    """The fixture model over the corpus dictionaries: 10,000 word rows, 200,000 buckets,
    embedding 8, hidden 8, one class per corpus label."""
    # Both dictionaries are small (class set, vocabulary cap) and used several times.
    labels = cut_lineage(cj.corpus_labels(spark, data_dir))
    n_classes = labels.count()
    spec = model.ModelSpec(n_words=FIXTURE_WORDS, n_classes=n_classes, embed_dim=FIXTURE_DIM,
                           hidden_size=FIXTURE_HIDDEN, ngram_size=cj.NGRAM_SIZE, max_len=cj.MAX_LEN)
    return ModelBundle(model.fixture_weights(spark, spec), cut_lineage(cj.corpus_vocab(spark, data_dir)), labels, spec)


def _corpus_features(spark: SparkSession, data_dir: str, bundle: ModelBundle) -> DataFrame:
    corpus = cj.corpus_table(spark, data_dir)
    return cj.corpus_features(corpus, bundle.vocab, bundle.labels, bundle.spec.max_len, bundle.spec.ngram_size)


def scored_corpus(spark: SparkSession, data_dir: str, outputs=("logits",)) -> DataFrame:
    """Every corpus row featurized and scored with the fixture model: row_id, label_id,
    logits (and pooled), pred."""
    return _scored_with(spark, data_dir, fixture_bundle(spark, data_dir), outputs)


def _scored_with(spark: SparkSession, data_dir: str, b: ModelBundle, outputs=("logits",)) -> DataFrame:
    feats = _corpus_features(spark, data_dir, b)
    scored = logits_of(feats, model.fixture_arrays(b.spec), b.spec, ["row_id", "label_id"], outputs)
    return predict(scored)


# Forward pass -----------------------------------------------------------------------


def embed_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word, bigram and trigram embeddings of every corpus sample."""
    return scored_corpus(spark, data_dir, ("pooled", "logits")).select("row_id", "pooled")


def dense_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class logits of every corpus sample under the fixture model."""
    return scored_corpus(spark, data_dir).select("row_id", "logits")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class id and label of every corpus sample."""
    b = fixture_bundle(spark, data_dir)
    feats = _corpus_features(spark, data_dir, b)
    scored = logits_of(feats, model.fixture_arrays(b.spec), b.spec, ["row_id"])
    return predict(scored, b.labels, b.spec.n_classes).select("row_id", "pred", "class")


# Metrics ----------------------------------------------------------------------------


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(scored_corpus(spark, data_dir))


def macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_precision(scored_corpus(spark, data_dir))


def macro_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_recall(scored_corpus(spark, data_dir))


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_f1(scored_corpus(spark, data_dir))


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cross_entropy_loss(scored_corpus(spark, data_dir))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, accuracy and macro precision, recall and F1 of the fixture model."""
    return metrics.evaluate(scored_corpus(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class counts, precision, recall and F1 with the class labels."""
    b = fixture_bundle(spark, data_dir)
    b_labels = b.labels
    pc = metrics.per_class_metrics(_scored_with(spark, data_dir, b))
    return pc.join(b_labels, pc["class"] == b_labels["label_id"], "left").select(
        F.col("class").alias("label_id"), "label", "n_true", "n_pred", "tp", "precision", "recall", "f1"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes the model takes for which: rows per pair of true and predicted class,
    and their share of the true class."""
    b = fixture_bundle(spark, data_dir)
    pairs = metrics.confusion(_scored_with(spark, data_dir, b))
    predicted = b.labels.select(F.col("label_id").alias("predicted_id"), F.col("label").alias("predicted"))
    return pairs.join(b.labels, "label_id", "left").join(predicted, "predicted_id", "left").select(
        "label_id", "predicted_id", "label", "predicted", "n", "share")


def batch_mean_metrics(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Unweighted means of per-batch metrics over file-order batches of 32."""
    scored = scored_corpus(spark, data_dir)
    order = with_file_order(cj.corpus_table(spark, data_dir)).select("row_id", "pos")
    batched = split_ops.assign_batches(order, batch_size).select("row_id", "batch_id")
    return metrics.batch_mean_metrics(scored.join(batched, "row_id"))


# Bundles ----------------------------------------------------------------------------


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixture model saved as a bundle and its weights loaded back."""
    out = job_dir(spark, "model_bundle_roundtrip", stable_key(table_path(data_dir, "corpus_lines")))
    save_model_bundle(fixture_bundle(spark, data_dir), out)
    return load_model_bundle(spark, out).weights


def evaluate_bundle(bundle: ModelBundle, corpus: DataFrame) -> DataFrame:
    """Evaluate a bundle on a labeled table with the bundle's own dictionaries; a label
    the bundle does not know fails the job."""
    from embag.plans.corpus_jobs import corpus_features

    feats = corpus_features(corpus, bundle.vocab, bundle.labels, bundle.spec.max_len, bundle.spec.ngram_size,
                            vocab_size=bundle.spec.n_words, on_unknown="error")
    scored = predict(logits_of(feats, bundle.model_source(), bundle.spec, ["row_id", "label_id"]))
    return metrics.evaluate(scored)


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fixture model, load it, evaluate it on the whole corpus, store the
    result record and log the five metrics."""
    from embag.sources.records import log_metrics, write_result_record

    key = stable_key(table_path(data_dir, "corpus_lines"))
    model_dir = job_dir(spark, "evaluate_model_job", key) + "/model"
    save_model_bundle(fixture_bundle(spark, data_dir), model_dir)
    bundle = load_model_bundle(spark, model_dir)
    result = evaluate_bundle(bundle, cj.corpus_table(spark, data_dir)).cache()
    out = job_dir(spark, "evaluate_model_job", key)
    write_result_record(result.select("acc"), f"{out}/result")
    log_metrics(result.select(F.lit(0).cast("bigint").alias("run_id"), "*"), "evaluation", f"{out}/metrics",
                ["loss", "acc", "precision", "recall", "f1"])
    return result


# Documents --------------------------------------------------------------------------


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring folder as documents: hidden names and blank files skipped, text stripped."""
    return documents_from_files(read_table(spark, data_dir, "score_docs"))


def featurize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every document with the corpus vocabulary."""
    docs = read_text_files(spark, data_dir)
    spec = model.ModelSpec(n_words=cj.VOCAB_SIZE, n_classes=1, ngram_size=cj.NGRAM_SIZE, max_len=cj.MAX_LEN)
    return text_features(docs, cj.corpus_vocab(spark, data_dir), spec, "path", vocab_size=cj.VOCAB_SIZE)


def score_documents(docs: DataFrame, bundle: ModelBundle, key: str = "path",
                    tokenizer: TextTokenizer | None = None) -> DataFrame:
    """``(Filename, Class)`` for every document, split and featurized the way the bundle says.
    ``tokenizer`` overrides the bundle's own."""
    tokens = (tokenizer or bundle.tokenizer).split(docs)
    feats = text_features(tokens, bundle.vocab, bundle.spec, key, tokens_col="tokens")
    scored = predict(logits_of(feats, bundle.model_source(), bundle.spec, [key]), bundle.labels, bundle.spec.n_classes)
    return scored.select(F.col(key).alias("Filename"), F.col("class").alias("Class"))


def saved_fixture(spark: SparkSession, data_dir: str, job: str) -> ModelBundle:
    model_dir = job_dir(spark, job, stable_key(table_path(data_dir, "corpus_lines"))) + "/model"
    save_model_bundle(fixture_bundle(spark, data_dir), model_dir)
    return load_model_bundle(spark, model_dir)


def report_scores(scores: DataFrame, folder: str, preview_rows: int = 5) -> DataFrame:
    """Write and return how many rows were scored and the first few of them, by file name."""
    first = scores.orderBy("Filename", "Class").limit(preview_rows).agg(F.sort_array(F.collect_list(F.struct("Filename", "Class"))).alias("preview"))
    scores.agg(F.count(F.lit(1)).alias("n_rows")).join(first).write.mode("overwrite").json(folder)
    return scores.sparkSession.read.schema("n_rows long, preview array<struct<Filename:string,Class:string>>").json(folder)


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the document folder with a saved bundle, write the score files and a
    report of their size with a preview, and return the scores as written."""
    from embag.sources.records import write_scores

    bundle = saved_fixture(spark, data_dir, "score_documents_job")
    out = job_dir(spark, "score_documents_job", stable_key(table_path(data_dir, "score_docs")))
    write_scores(score_documents(read_text_files(spark, data_dir), bundle), f"{out}/scores", mode="overwrite")
    scores = spark.read.parquet(f"{out}/scores")
    report_scores(scores, f"{out}/report")
    return scores


def score_by_bundle_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored with two bundles, one learned from texts split at spaces and one from
    segmented words. Each is loaded from its folder alone, and brings its own tokenizer."""
    from embag.plans.request_jobs import seg_dictionary, segmented_vocab

    out = job_dir(spark, "score_by_bundle_tokenizer", stable_key(table_path(data_dir, "score_docs")))
    spaces = fixture_bundle(spark, data_dir)
    words = replace(spaces, vocab=cut_lineage(segmented_vocab(spark, data_dir)),
                    tokenizer=TextTokenizer(WORDS, seg_dictionary(spark, data_dir).select("word", "freq")))
    scored = []
    for name, bundle in (("spaces", spaces), ("words", words)):
        folder = save_model_bundle(bundle, f"{out}/{name}")
        scores = score_documents(read_text_files(spark, data_dir), load_model_bundle(spark, folder))
        scores.write.mode("overwrite").parquet(f"{out}/{name}-scores")
        report_scores(spark.read.parquet(f"{out}/{name}-scores"), f"{out}/{name}-report")
        scored.append(spark.read.parquet(f"{out}/{name}-scores").select(F.lit(name).alias("bundle"), "Filename", "Class"))
    return scored[0].unionByName(scored[1])


def scored_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scored documents per predicted class."""
    scores = score_documents_job(spark, data_dir)
    return scores.groupBy("Class").agg(F.count(F.lit(1)).alias("n"))


def union_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score even and odd document ids in two runs, then read both outputs as one table
    and report its size."""
    from embag.sources.records import read_scores, write_scores

    bundle = saved_fixture(spark, data_dir, "union_scores")
    base = job_dir(spark, "union_scores", stable_key(table_path(data_dir, "score_docs")))
    files = read_table(spark, data_dir, "score_docs")
    for name, parity in (("even", 0), ("odd", 1)):
        part = documents_from_files(files.where(F.col("doc_id") % 2 == parity))
        write_scores(score_documents(part, bundle), f"{base}/{name}", mode="overwrite")
    scores = read_scores(spark, [f"{base}/even", f"{base}/odd"])
    report_scores(scores, f"{base}/report")
    return scores


def score_corpus_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus text, numbered in file order, scored without its label."""
    b = fixture_bundle(spark, data_dir)
    texts = cj.first_texts(cj.corpus_table(spark, data_dir), None)
    feats = text_features(texts, b.vocab, b.spec, "index")
    scored = predict(logits_of(feats, model.fixture_arrays(b.spec), b.spec, ["index"]), b.labels, b.spec.n_classes)
    return scored.select("index", F.col("class").alias("Class"))
