"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators select the
columns they need before adding new ones, so extra columns cannot cause name collisions. Nothing
outside this subpackage depends on it.
"""
