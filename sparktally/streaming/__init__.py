"""Continuous jobs: the post feed and dropped CSV files read as streams.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarted on the same folders resumes where it stopped, without loss or
duplicates.
"""
