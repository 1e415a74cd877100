"""Structured Streaming jobs over raw files arriving in a folder.

Each job keeps its progress in a checkpoint folder, so stopping and starting
it again with the same folders neither loses nor repeats input rows.
"""
