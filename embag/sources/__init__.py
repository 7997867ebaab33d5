"""Readers and writers for the formats a text-classification workload exchanges."""
