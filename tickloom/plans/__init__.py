"""Batch jobs that read and write a tick store. Every job is safe to rerun."""
