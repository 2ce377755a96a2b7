"""Sinks: writing device files and ledger snapshots."""
