"""Readers and writers for raw tables and exchange formats."""
