"""Batch jobs. Each reads the previous job's persisted output and is safe to rerun after any interruption."""
