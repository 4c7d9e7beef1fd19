"""End-to-end pipelines that write CSV outputs or catalog tables."""
