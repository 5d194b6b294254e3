"""Readers and writers for raw tables, landed files, stored tables and reports on any Hadoop file system."""
