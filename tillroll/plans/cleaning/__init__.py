"""The cleaning pipeline for raw invoice lines, and its individual steps."""
