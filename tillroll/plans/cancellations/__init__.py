"""Reconciliation of cancellations against sales."""
