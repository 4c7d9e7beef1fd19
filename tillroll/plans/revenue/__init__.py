"""Revenue by time and market."""
