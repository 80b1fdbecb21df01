"""Reusable DataFrame operators: profiles, quantiles, ordering, encoders,
splits, metrics, deduplication, clustering, neighbours and projections."""
