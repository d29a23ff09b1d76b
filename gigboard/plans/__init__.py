"""Batch jobs that read input paths and write output folders. All are idempotent and safe to rerun after interruption."""
