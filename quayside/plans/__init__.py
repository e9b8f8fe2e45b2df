"""DataFrame transformations that derive each warehouse table from its upstream tables.

Nothing here writes a table, so batch jobs, streams and notebooks share the same definitions.
"""
