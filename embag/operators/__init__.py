"""DataFrame operators of the classification workload."""
