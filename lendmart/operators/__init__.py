"""Domain-independent DataFrame operators. Each documents what bounds the workload of a single task."""
