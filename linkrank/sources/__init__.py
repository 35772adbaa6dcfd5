"""Readers and writers: the given tables, dump text files and link-list text."""
