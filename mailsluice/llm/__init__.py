"""Text preprocessing for language model training. Nothing else in the library depends on this package.

Operators take DataFrames with conventional column names (an integer ``doc_id`` and ``text``, unless
documented otherwise) and read only the documented columns, so extra columns cannot collide with
internal ones. ``queries`` applies each operator to a folder of tables.
"""
