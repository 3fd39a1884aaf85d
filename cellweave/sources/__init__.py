"""Readers and writers: input tables, files, the catalog, stored tables and scratch space."""
