"""Readers for raw tables, feeds and messages, and storage for the tables that jobs publish."""
