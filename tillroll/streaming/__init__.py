"""Streaming jobs that incrementally update tables as deliveries and files arrive."""
