"""Readers and writers for every file layout that the jobs use."""
