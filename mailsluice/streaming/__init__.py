"""Structured Streaming jobs that read from landing folders.

Mail can arrive weeks late and must still be processed, so no job uses a watermark. State is persisted
on disk, mostly in tables partitioned by day, and each micro-batch reads only the partitions it affects.
Every job stores its checkpoint under its own folder and resumes from it on restart.
"""
