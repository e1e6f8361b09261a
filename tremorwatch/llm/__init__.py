"""Text corpus preparation for language-model training: scoring, deduplication and packing.

Operators take and return DataFrames. Those that add columns overwrite any existing column of the
same name and preserve all other columns. The rest of the library doesn't depend on this
package.
"""
