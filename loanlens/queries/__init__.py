"""Predefined analytical queries. Each takes ``(spark, data_dir)`` and returns one DataFrame.

``data_dir`` is a raw data directory that may also contain the ``stored_models``, ``scoring_requests`` and
``raw_files`` tables. It is read-only: intermediate output goes to a new directory under the session's
checkpoint directory. Use ``loanlens.jobs`` to persist tables, models and reports to your own directories.

The ``*_sql`` modules define equivalent DuckDB queries over views named after the tables.
"""
