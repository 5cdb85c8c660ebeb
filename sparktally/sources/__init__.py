"""Readers for the feed, the place list and the dropped CSV post files."""
