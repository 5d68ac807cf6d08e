"""Readers: the landing area of fetched objects, archives, and catalog tables."""
