"""Reusable DataFrame operators: ordering, lookups, records, features, profiles, k-means, similarity."""
