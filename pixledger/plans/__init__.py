"""Batch jobs. Each composes operators, commits its result to a warehouse and can be restarted after an interruption."""
