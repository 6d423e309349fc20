"""DataFrame operators: row comparison, ordering, reconciliation, profiling,
validation, features, models and metrics."""
