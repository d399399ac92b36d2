"""Alternating least squares (ALS) matrix factorization: training, tuning, scoring and search."""
