"""Batch jobs. Each takes its inputs and an output directory, writes named tables there, and is safe to rerun."""
