"""Incremental batch and streaming table updates from feed deliveries."""
