"""Generic Spark utilities with no email-specific logic."""
