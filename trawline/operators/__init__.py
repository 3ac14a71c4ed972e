"""DataFrame transformations used by jobs: joins, aggregations and iterative algorithms."""
