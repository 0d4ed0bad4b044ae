"""Structured Streaming jobs that incrementally update features as files are added to the raw tables.

Each job processes the data added since its last run with the same ``output_dir`` and returns its
output table. Watermarks are not used because rows can arrive months late and must not be dropped.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
