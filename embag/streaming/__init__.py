"""Structured Streaming jobs: corpus ingest, document and request scoring, and loss
monitoring. Each keeps its progress in a checkpoint folder and writes every micro-batch
under its batch id, so a restart replays at most the unfinished batch and overwrites
its output instead of adding rows twice."""
