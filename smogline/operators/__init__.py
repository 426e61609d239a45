"""DataFrame -> DataFrame operators: cleaning, reports, advice, splits and metrics."""
