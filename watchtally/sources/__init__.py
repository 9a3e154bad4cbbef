"""Readers and writers for raw files, input tables, the warehouse and intermediate storage."""
