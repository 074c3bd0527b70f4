"""Definitions of the three sensor feeds and normalization of their raw rows into signals."""
