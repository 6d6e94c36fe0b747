"""Outputs: keyed result tables and quarantine tables."""
