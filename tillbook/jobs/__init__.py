"""Batch entry points: each reads its input, applies the plans and publishes the result."""
