"""Readers and writers for raw feeds, the zone lookup, stored tables and scratch space."""
