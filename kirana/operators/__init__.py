"""Warehouse building blocks: keys, dimensions, facts, lookups, checks, history."""
