"""DataFrame operators: preparation, assignment, statistics, k-means, reports, quality and metrics."""
