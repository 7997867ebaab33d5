"""embag: supervised text classification with an embedding-bag model on Apache Spark.

The package reads labeled text, builds label indexes and vocabularies, makes exact
seeded train/validation/test splits, turns text into padded token ids and hashed
n-gram ids, trains the classifier across executors, evaluates and compares models,
and scores tables and streams. Everything is expressed with DataFrames; Python runs
on executors only inside Arrow batches (model forward/backward passes and Han
dictionary segmentation).

Sub-packages:

- ``functions``: Column expressions (stripping, tokenizing, hashing, padding, argmax, loss).
- ``sources``: readers and writers (corpus lines, text folders, label/vocabulary files,
  dataset and model bundles, result records, metric logs, score files).
- ``operators``: DataFrame-to-DataFrame operators (ranks, vocabularies, encoding,
  splits, batches, profiles, metrics, loss-log analysis, model scoring, training).
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of ingest, scoring and loss monitoring.
"""

__version__ = "0.1.0"
