"""Lending business logic as DataFrame transformations: history features, request scoring and model analysis."""
