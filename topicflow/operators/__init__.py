"""DataFrame-to-DataFrame operators: topics, windows, ranking and the analyses built on them."""
