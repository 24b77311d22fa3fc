"""Readers and writers for uploads, archives, files, feeds, web pages and stored tables."""
