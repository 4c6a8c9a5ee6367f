"""Relational building blocks: dimensions, order metrics, sales lines and
distributed order statistics."""
