"""Structured Streaming jobs over landing folders and raw tables.

Every job keeps its progress in a checkpoint folder, so a stop and restart
neither skips nor repeats input files, and runs with
``trigger(availableNow=True)`` by default: it processes what has landed and
stops, which suits scheduled runs; pass another trigger to run continuously.
"""
