"""Summary metrics."""
