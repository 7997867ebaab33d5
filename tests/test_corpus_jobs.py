"""The corpus jobs against reference SQL on the sf0.01 and odd tables."""

import pytest

from embag.plans import corpus_jobs as jobs
from embag.plans import corpus_oracles as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("parse_text_label", sql.PARSE_TEXT_LABEL),
    ("drop_blank_lines", sql.DROP_BLANK_LINES),
    ("malformed_line_report", sql.MALFORMED_LINE_REPORT),
    ("ingest_labeled_corpus", sql.INGEST_LABELED_CORPUS),
    ("tokenize_text", sql.TOKENIZE_TEXT),
    ("build_label_index", sql.BUILD_LABEL_INDEX),
    ("word_counts", sql.WORD_COUNTS),
    ("build_vocab", sql.BUILD_VOCAB),
    ("encode_tokens", sql.ENCODE_TOKENS),
    ("pad_truncate", sql.PAD_TRUNCATE),
    ("bigram_hash", sql.BIGRAM_HASH),
    ("trigram_hash", sql.TRIGRAM_HASH),
    ("featurize_corpus", sql.FEATURIZE_CORPUS),
    ("encode_labels", sql.ENCODE_LABELS),
    ("decode_labels", sql.DECODE_LABELS),
    ("split_counts", sql.SPLIT_COUNTS),
    ("assign_batches", sql.ASSIGN_BATCHES),
    ("head_texts", sql.HEAD_TEXTS),
    ("export_scoring_folder", sql.EXPORT_SCORING_FOLDER),
    ("text_length_stats", sql.TEXT_LENGTH_STATS),
    ("label_distribution", sql.LABEL_DISTRIBUTION),
    ("oov_rate_by_label", sql.OOV_RATE_BY_LABEL),
    ("vocab_coverage_curve", sql.VOCAB_COVERAGE_CURVE),
    ("label_list_check", sql.LABEL_LIST_CHECK),
    ("label_file_roundtrip", sql.LABEL_FILE_ROUNDTRIP),
    ("vocab_file_roundtrip", sql.VOCAB_FILE_ROUNDTRIP),
    ("prepare_dataset_bundle", sql.PREPARE_DATASET_BUNDLE),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, query):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), duck(sf_small), query)


@pytest.mark.parametrize("name,query", [c for c in CASES if c[0] in (
    "parse_text_label", "malformed_line_report", "word_counts", "build_vocab", "featurize_corpus",
    "encode_labels", "label_list_check", "text_length_stats")], ids=lambda c: c if isinstance(c, str) else None)
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, query):
    assert_same_rows(getattr(jobs, name)(spark, sf_odd), duck(sf_odd), query)


def test_split_rejects_bad_ratios(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.write_split_bundles(str(tmp_path), spark, str(tmp_path / "o"), train_ratio=0.8, validation_ratio=0.3)
    with pytest.raises(ValueError):
        jobs.write_split_bundles(str(tmp_path), spark, str(tmp_path / "o"), train_ratio=-0.1)
