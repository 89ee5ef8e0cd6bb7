"""Reusable relational DataFrame transformations that tolerate heavily skewed keys."""
