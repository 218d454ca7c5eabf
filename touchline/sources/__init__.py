"""Readers and writers for raw input files, warehouse tables and persisted results."""
