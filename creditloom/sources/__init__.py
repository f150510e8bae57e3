"""Readers for the lender's source tables and writers for tables used by downstream jobs."""
