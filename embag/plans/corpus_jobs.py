"""Jobs over the labeled corpus: parsing, validation, dictionaries, features, splits
and profiles. Inputs are the raw-line table ``corpus_lines`` and, where a supplied
label file is used, ``label_list``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.functions import ngrams, text
from embag.operators import encode as enc
from embag.operators import profile, split, vocab
from embag.session import built_once, cut_lineage, job_dir, stable_key
from embag.sources import corpus as src
from embag.sources import dictionaries as dicts
from embag.sources import records
from embag.sources.dataset_bundle import read_dataset_bundle, write_dataset_bundle
from embag.sources.tables import read_table, table_path, table_version
from embag.sources.text_files import write_text_files

VOCAB_SIZE = 10000
MAX_LEN = 32
NGRAM_SIZE = 200000


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def ingest_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "ingest_labeled_corpus", stable_key(table_version(spark, data_dir, "corpus_lines")))


def corpus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed corpus ``(row_id, file_name, line_no, text, label)``.

    The raw lines are read, de-duplicated and validated once per application and version
    of the input (into the shared job folder); every corpus job reads that table. A job that needs the corpus in several branches (vocabulary, label
    index, features) thus scans a column-pruned Parquet table instead of repeating the
    de-duplicating shuffle of all raw lines in each branch.
    """
    out = ingest_dir(spark, data_dir)
    built_once(spark, out, lambda: _ingest(spark, data_dir, out))
    return spark.read.parquet(f"{out}/corpus")


def ordered_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed corpus with ``pos``, its 0-based place in file order."""
    return src.with_file_order(corpus_table(spark, data_dir))


def corpus_vocab(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    return vocab.vocab_from_corpus(corpus_table(spark, data_dir), vocab_size)


def corpus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocab.build_label_index(corpus_table(spark, data_dir))


def supplied_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.read_label_list(read_table(spark, data_dir, "label_list"))


# Parsing and validation -------------------------------------------------------------


def parse_text_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-blank line: text and label, or malformed when it has no tab."""
    return src.parse_text_label(lines_table(spark, data_dir))


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line, stripped, that is not blank."""
    c = src.classify_lines(lines_table(spark, data_dir))
    return c.where(F.col("status") != "blank").select("line_id", F.col("clean").alias("line"))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus file: lines read, blank, malformed and kept."""
    return src.line_report(lines_table(spark, data_dir))


def ingest_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated corpus table, the quarantine of malformed lines and the line
    report; return the corpus table as stored. A rerun on unchanged input returns the table
    already written, and changed input gets a new folder, so results being read stay."""
    return corpus_table(spark, data_dir)


def _ingest(spark: SparkSession, data_dir: str, out: str) -> None:
    # One pass reads, de-duplicates and classifies the lines; the three outputs are
    # written from that checkpoint instead of re-reading the raw lines three times. The
    # checkpoint holds each raw line once; text and label are cut from it again.
    classified = src.with_fields(cut_lineage(src.line_status(lines_table(spark, data_dir))))
    src.corpus_of(classified).write.mode("overwrite").parquet(f"{out}/corpus")
    src.quarantine_of(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    src.report_of(classified).write.mode("overwrite").parquet(f"{out}/report")


# Tokens, dictionaries and features --------------------------------------------------


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every corpus text, split at each single space."""
    return corpus_table(spark, data_dir).select("row_id", text.tokenize("text").alias("tokens"))


def build_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corpus labels numbered in code point order."""
    return corpus_labels(spark, data_dir)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token and its first occurrence in file order."""
    return vocab.word_counts(corpus_table(spark, data_dir)).drop("first_key")


def build_vocab(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The capped vocabulary of the corpus."""
    return corpus_vocab(spark, data_dir, vocab_size)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untruncated word ids of every corpus text."""
    corpus = corpus_table(spark, data_dir)
    v = corpus_vocab(spark, data_dir)
    return enc.encode_texts(corpus.select("row_id", "text"), v, vocab_size=VOCAB_SIZE).select("row_id", "word_ids")


def pad_truncate(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Word ids cut or right-padded to ``max_len``."""
    ids = encode_tokens(spark, data_dir)
    return ids.select("row_id", ngrams.pad_truncate("word_ids", max_len).alias("ids"))


def _padded_ids(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    corpus = corpus_table(spark, data_dir)
    v = corpus_vocab(spark, data_dir)
    ids = enc.encode_texts(corpus.select("row_id", "text"), v, max_len=max_len, vocab_size=VOCAB_SIZE)
    return ids.select("row_id", ngrams.pad_truncate("word_ids", max_len).alias("ids"))


def bigram_hash(spark: SparkSession, data_dir: str, ngram_size: int = NGRAM_SIZE) -> DataFrame:
    """Hashed previous-word ids of the padded word ids."""
    return _padded_ids(spark, data_dir).select("row_id", ngrams.bigram_hash("ids", ngram_size).alias("bigram_ids"))


def trigram_hash(spark: SparkSession, data_dir: str, ngram_size: int = NGRAM_SIZE) -> DataFrame:
    """Hashed previous-two-word ids of the padded word ids."""
    return _padded_ids(spark, data_dir).select("row_id", ngrams.trigram_hash("ids", ngram_size).alias("trigram_ids"))


def corpus_features(corpus: DataFrame, vocab_df: DataFrame, labels: DataFrame, max_len: int = MAX_LEN,
                    ngram_size: int = NGRAM_SIZE, vocab_size: int = VOCAB_SIZE, on_unknown: str = "zero") -> DataFrame:
    """``(row_id, label_id, word_ids, bigram_ids, trigram_ids)`` of a labeled corpus.

    Only the first ``max_len`` tokens are looked up. Both lookups happen where the rows are,
    so nothing is shuffled.
    """
    labeled = enc.encode_labels(corpus.select("row_id", "text", "label"), labels, on_unknown=on_unknown,
                                max_labels=labels.count())
    ids = enc.encode_texts(labeled.select("row_id", "label_id", "text"), vocab_df, max_len=max_len, vocab_size=vocab_size)
    feats = enc.add_ngram_features(ids, "word_ids", max_len, ngram_size)
    return feats.select("row_id", "label_id", "word_ids", "bigram_ids", "trigram_ids")


def featurize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready samples of the corpus, written with the vocabulary and label index."""
    out = job_dir(spark, "featurize_corpus", stable_key(table_path(data_dir, "corpus_lines")))
    corpus = corpus_table(spark, data_dir)
    # The dictionaries are small (vocabulary cap, class set); each is computed once and
    # serves both its file and the feature lookups.
    v = cut_lineage(corpus_vocab(spark, data_dir))
    labels = cut_lineage(corpus_labels(spark, data_dir))
    dicts.write_vocab_file(v, out)
    dicts.write_label_file(labels, out)
    corpus_features(corpus, v, labels).write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids of the corpus labels from the supplied label file; unknown labels get 0."""
    corpus = corpus_table(spark, data_dir)
    return enc.encode_labels(corpus.select("row_id", "label"), supplied_labels(spark, data_dir)).select(
        "row_id", "label_id", "unknown"
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids mapped back through the same label file."""
    ids = encode_labels(spark, data_dir).select("row_id", "label_id")
    return enc.decode_labels(ids, supplied_labels(spark, data_dir)).select("row_id", "label_id", "class")


# Splits and batches -----------------------------------------------------------------


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 0, random_split: bool = False) -> DataFrame:
    """A seeded permutation of the corpus rows."""
    return split.seeded_shuffle(corpus_table(spark, data_dir).select("row_id"), "row_id", seed, random_split).select(
        "row_id", "rank"
    )


def split_dataset(spark: SparkSession, data_dir: str, train_ratio: float = 0.7, validation_ratio: float = 0.1,
                  seed: int = 0, random_split: bool = False) -> DataFrame:
    """Exact-size train/validation/test membership of every corpus row."""
    rows = corpus_table(spark, data_dir).select("row_id")
    return split.split_dataset(rows, "row_id", train_ratio, validation_ratio, seed, random_split).select("row_id", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and in total."""
    return split.split_counts(split_dataset(spark, data_dir))


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Consecutive mini-batches of the corpus in file order."""
    return split.assign_batches(ordered_corpus(spark, data_dir), batch_size).select("row_id", "batch_id")


def head_texts(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` corpus texts in file order (all of them when ``n`` is None)."""
    return first_texts(corpus_table(spark, data_dir), n)


def first_texts(corpus: DataFrame, n: int | None) -> DataFrame:
    """``(index, text)`` of the first ``n`` rows in file order.

    A bounded ``n`` is a top-k: each partition keeps its first ``n`` rows and one task
    merges them. ``n=None`` numbers every row with the distributed exact rank.
    """
    if n is None:
        return src.with_file_order(corpus, "index").select("index", "text")
    top = corpus.orderBy("file_name", "line_no").limit(n)
    from pyspark.sql import Window

    return top.select(
        (F.row_number().over(Window.orderBy("file_name", "line_no")) - 1).cast("bigint").alias("index"), "text"
    )


# Profiles ---------------------------------------------------------------------------


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tokens, integer mean and median tokens per text."""
    return profile.text_length_stats(corpus_table(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label."""
    return profile.label_distribution(corpus_table(spark, data_dir))


def length_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 token counts per label."""
    return profile.length_percentiles(corpus_table(spark, data_dir))


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tokens per label."""
    return profile.approx_distinct_tokens(corpus_table(spark, data_dir))


def oov_rate_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tokens outside the 10,000-word vocabulary, per label."""
    corpus = corpus_table(spark, data_dir)
    v = corpus_vocab(spark, data_dir)
    encoded = enc.encode_texts(corpus.select("row_id", "label", "text"), v, vocab_size=VOCAB_SIZE)
    return profile.oov_rate_by_label(encoded)


def vocab_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token coverage at vocabulary sizes 1,000 to 50,000."""
    counts = vocab.word_counts(corpus_table(spark, data_dir))
    return profile.vocab_coverage_curve(counts)


def label_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus labels checked against the supplied label file."""
    return profile.label_list_check(corpus_table(spark, data_dir), supplied_labels(spark, data_dir))


# Files ------------------------------------------------------------------------------


def label_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied label list written as ``label.txt`` and read back."""
    out = job_dir(spark, "label_file_roundtrip", stable_key(table_path(data_dir, "label_list")))
    path = dicts.write_label_file(supplied_labels(spark, data_dir), out)
    return dicts.read_label_file(spark, path)


def vocab_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus vocabulary written as one JSON object and read back."""
    out = job_dir(spark, "vocab_file_roundtrip", stable_key(table_path(data_dir, "corpus_lines")))
    path = dicts.write_vocab_file(corpus_vocab(spark, data_dir), out)
    return dicts.read_vocab_file(spark, path)


def export_scoring_folder(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` corpus texts written one per file (named by index) and read back."""
    out = job_dir(spark, "export_scoring_folder", stable_key(table_path(data_dir, "corpus_lines"), str(n)))
    texts = head_texts(spark, data_dir, n)
    folder = write_text_files(texts.select(F.col("index").alias("name"), "text"), f"{out}/texts")
    back = spark.read.text(folder, wholetext=True)
    return back.select(text.file_name_of(F.col("_metadata.file_path")).alias("name"), F.col("value").alias("text"))


# Dataset bundles -----------------------------------------------------------------------


def dataset_rows(corpus_ordered: DataFrame, labels: DataFrame) -> DataFrame:
    """``(row_id, pos, text, label, label_id)`` of a corpus in file order; every label
    must be in ``labels``."""
    return enc.encode_labels(corpus_ordered.select("row_id", "pos", "text", "label"), labels, on_unknown="error").select(
        "row_id", "pos", "text", "label", "label_id"
    )


def build_dataset_bundle(spark: SparkSession, data_dir: str, folder: str, vocab_size: int = VOCAB_SIZE) -> str:
    """Write the corpus, its label index and vocabulary as a bundle and its length profile
    next to it."""
    corpus = corpus_table(spark, data_dir)
    # The dictionaries need no positions, so they come from the corpus table directly
    # (first occurrences are ordered by file and line), each computed once.
    labels = cut_lineage(vocab.build_label_index(corpus))
    v = cut_lineage(vocab.vocab_from_corpus(corpus, vocab_size))
    write_dataset_bundle(dataset_rows(src.with_file_order(corpus), labels), labels, v, folder)
    bundle = read_dataset_bundle(spark, folder)
    profile.text_length_stats(bundle.rows).write.mode("overwrite").json(f"{folder}/length_stats")
    return folder


def prepared_bundle_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "prepare_dataset_bundle", stable_key(table_path(data_dir, "corpus_lines")))


def prepare_dataset_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as a dataset bundle; returns its rows as stored."""
    folder = build_dataset_bundle(spark, data_dir, prepared_bundle_dir(spark, data_dir))
    return read_dataset_bundle(spark, folder).rows.select("row_id", "text", "label", "label_id")


def write_split_bundles(bundle_dir: str, spark: SparkSession, out: str, train_ratio: float = 0.7,
                        validation_ratio: float = 0.1, seed: int = 0, random_split: bool = False) -> DataFrame:
    """Split a dataset bundle into ``out/train``, ``out/validation`` and ``out/test`` bundles
    carrying the same dictionaries, log each split's row count and return
    ``(row_id, split)`` as written."""
    split.check_ratios(train_ratio, validation_ratio)
    bundle = read_dataset_bundle(spark, bundle_dir)
    assigned = split.split_dataset(bundle.rows, "row_id", train_ratio, validation_ratio, seed, random_split).drop("rank")
    assigned = cut_lineage(assigned)
    for name in split.SPLITS:
        write_dataset_bundle(assigned.where(F.col("split") == name), bundle.labels, bundle.vocab, f"{out}/{name}")
    counts = split.split_counts(assigned.select("split"), train_ratio, validation_ratio)
    records.log_metrics(
        counts.groupBy().pivot("split", list(split.SPLITS) + ["total"]).agg(F.first("n")).select(
            F.lit(0).cast("bigint").alias("run_id"), "*"),
        "split", f"{out}/metrics", list(split.SPLITS) + ["total"],
    )
    parts = [read_dataset_bundle(spark, f"{out}/{name}").rows.select("row_id", F.lit(name).alias("split"))
             for name in split.SPLITS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def split_dataset_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared bundle split 70/10/20 into three bundles."""
    bundle_dir = build_dataset_bundle(spark, data_dir, prepared_bundle_dir(spark, data_dir))
    out = job_dir(spark, "split_dataset_bundles", stable_key(table_path(data_dir, "corpus_lines")))
    return write_split_bundles(bundle_dir, spark, out)
