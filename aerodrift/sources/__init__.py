"""Readers and writers for the fleet's tables."""
