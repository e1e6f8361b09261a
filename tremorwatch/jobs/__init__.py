"""Idempotent batch jobs. Each can be rerun after a failure without writing duplicate output."""
