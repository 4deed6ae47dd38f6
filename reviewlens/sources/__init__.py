"""Readers for the stored collection, the feed and landing folders."""
