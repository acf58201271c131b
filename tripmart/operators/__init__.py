"""Distributed alternatives to Spark operations that usually process a whole group in one task."""
