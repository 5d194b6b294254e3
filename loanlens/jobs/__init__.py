"""Batch jobs that read input folders and write tables, models and reports. Run them with ``python -m loanlens``."""
