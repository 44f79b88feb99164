"""Pure-Python reference implementations of every query, used to verify the Spark results.

This package does not import the library under test and uses the standard library where possible
(header decoding, time zones, regular expressions, JSON).
"""
