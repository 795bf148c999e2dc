"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` runs them over a folder of tables.
"""
