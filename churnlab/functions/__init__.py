"""Column builders shared by the operators: dates, draws, aggregates, intervals."""
