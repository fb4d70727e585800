"""Cleaned service lines and their aggregates by provider, specialty, state and procedure."""
