"""Composable DataFrame transformations.

Two schemas are used throughout. A *cell table* stores a sparse matrix, with one row per
``user_id, song_id`` pair that has a value. A *factor table* has the schema
``id bigint, factors array<double>``, with one row per user or song.
"""
