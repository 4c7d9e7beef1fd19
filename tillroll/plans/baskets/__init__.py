"""Market basket analysis and customer similarity."""
