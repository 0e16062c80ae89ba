"""DataFrame operators over comments and reports: cleaning, aggregates, rankings, comparison, analytics, sketches, checks."""
