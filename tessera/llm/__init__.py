"""Operators that turn raw documents into training data for language models.

Each module holds one operator with its own general interface; ``jobs`` holds
the thin jobs that apply them to a folder of tables.
"""
