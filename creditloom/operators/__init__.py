"""Reusable DataFrame operators: windows, ranks, joins, encoding, profiling and evaluation."""
