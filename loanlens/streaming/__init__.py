"""Structured Streaming jobs that apply the batch plans to streams and update output tables incrementally."""
