"""Readers of the tables, files and streams the jobs consume."""
