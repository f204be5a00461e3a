"""Warehouse models: staging, intermediate, the star schema of dimensions and facts, and the reporting mart."""
