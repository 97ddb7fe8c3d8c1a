"""Training-data operations: deduplication, filtering, classification, privacy and mixing of text corpora.

Each module holds one operator over DataFrames; ``queries`` applies them to a folder of tables.
"""
