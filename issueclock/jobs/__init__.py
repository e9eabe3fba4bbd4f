"""Batch jobs. Each takes its inputs and targets as arguments and can be rerun if interrupted."""
