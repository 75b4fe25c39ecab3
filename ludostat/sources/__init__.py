"""Readers for the shop's raw sources and for stored tables."""
