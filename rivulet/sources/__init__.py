"""Readers for topic logs, landed tables and files, as batch or stream."""
