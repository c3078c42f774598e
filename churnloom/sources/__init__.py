"""Readers and writers for declared input tables, CSV files, raw deliveries, and tables that support upserts."""
