"""Row-level column expressions used to build the operators."""
