"""Readers for landed data, and the tables and files that jobs write."""
