"""Structured Streaming jobs over arriving sales files and web-log files.

Every job reads a folder of files as a stream, keeps its progress and
state in a checkpoint folder, and runs with ``availableNow`` triggers by
default (process what has arrived, then stop), so it can be scheduled as a
batch job and resumed after a stop without losing or repeating rows.
"""
