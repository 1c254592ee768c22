"""Readers of input tables and writers of outboxes, snapshots and reports."""
