"""DataFrame operators, independent of storage paths. The jobs in `plans` compose them into pipelines."""
