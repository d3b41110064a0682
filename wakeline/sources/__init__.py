"""Readers and writers for input tables, delivered CSV files, versioned tables and result files."""
