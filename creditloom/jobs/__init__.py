"""Batch jobs. Each takes an input directory and an output directory and is safe to rerun."""
