"""Structured Streaming jobs that incrementally update tables from the live feed and incoming files.

Each job takes a stream and an output directory for its tables and checkpoint. When restarted on the same directory,
it resumes from the checkpoint, and its results do not depend on how the input was split into micro-batches.
Without a trigger `interval` such as '1 minute', a job processes all available data and then stops.

Reports are accepted however late they arrive, which rules out a watermark. Because streaming state could then never be
evicted, deduplication uses a date-partitioned table instead, and each batch reads only the partitions for its dates.
"""
