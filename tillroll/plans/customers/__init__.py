"""Customer metrics, segments and retention."""
