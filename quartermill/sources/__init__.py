"""Readers and writers: input tables, delimited files, JSON, landing folders, the warehouse."""
