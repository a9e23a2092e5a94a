"""DataFrame -> DataFrame operators: labels, features, sampling, sequences,
statistics, metrics and models."""
