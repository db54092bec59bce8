"""Readers for the source sheets and writers for the keyed tables."""
