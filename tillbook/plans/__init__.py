"""Business logic as DataFrame transformations. Monetary values stay decimal in this layer."""
