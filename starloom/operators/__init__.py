"""DataFrame operators: keys, ordering, checks, column utilities and graph grouping."""
