"""Token lookup in place against the join, and a plan without shuffles."""

from embag.operators import encode
from embag.plans import corpus_jobs as cj
from embag.session import cut_lineage


def test_lookup_in_place_equals_the_join(spark):
    vocab = spark.createDataFrame([("[PAD]", 0), ("[UNK]", 1), ("a", 2), ("é", 3), ("", 4)], "word string, word_id bigint")
    rows = [(1, ["a", "b", "é", "", "a"]), (2, []), (3, None), (4, [None, "a"]), (5, ["zz"] * 40), (6, ["a"])]
    texts = spark.createDataFrame(rows, "row_id bigint, tokens array<string>").repartition(2)
    for max_len in (None, 3):
        joined, found = ({r.row_id: r.word_ids for r in encode.encode_tokens(texts, vocab, max_len=max_len, vocab_size=size).collect()}
                         for size in (None, 5))
        assert joined == found and found[1] == [2, 1, 3, 4, 2][:max_len] and found[2] == found[3] == []


def test_featurizing_shuffles_nothing(spark, sf_tiny):
    corpus = cj.corpus_table(spark, sf_tiny)
    features = cj.corpus_features(corpus, cj.corpus_vocab(spark, sf_tiny), cut_lineage(cj.corpus_labels(spark, sf_tiny)))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
