"""Readers and writers: the behavior log, extract files, the feed, tables."""
