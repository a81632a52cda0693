"""Batch jobs that read stored tables or landing files, apply a plan, and write the result."""
