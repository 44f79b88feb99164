"""Data sources: input tables, landing folders, mail, and directory trees of manifest files."""
