"""Training-data operators: tokens, duplicates, scoring, mixing and classification.

Every operator takes a DataFrame of documents and column names and returns a
DataFrame; ``queries`` applies them to whole tables.
"""
