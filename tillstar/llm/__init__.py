"""Text preparation for language model training: labelling, filtering, deduplication, mixing and formatting.

The operators take and return DataFrames; `tillstar.llm.queries` applies them to a directory of Parquet tables. Nothing
else in the library depends on this package.
"""
