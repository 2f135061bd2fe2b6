"""Readers for the landed feed, the stores and the other input tables."""
