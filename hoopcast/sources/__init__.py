"""Scans, loaders and sinks for the stored tables and exports."""
