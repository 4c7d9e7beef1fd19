"""Models trained on the sales history, each evaluated against a simple baseline."""
