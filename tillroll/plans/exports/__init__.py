"""Reading, validating and writing CSV exports."""
