"""DataFrame operators of the retention pipeline."""
