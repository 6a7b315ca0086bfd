"""Readers and writers for stored tables and raw exports."""
