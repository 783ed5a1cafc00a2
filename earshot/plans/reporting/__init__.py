"""Reporting marts and saved analyses."""
