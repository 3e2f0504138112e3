"""Operators that prepare training text for language models at corpus scale.

Each module holds one operator over DataFrames; ``queries`` applies them to the stored tables.
"""
