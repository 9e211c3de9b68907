"""Reusable DataFrame transformations that do not reference any table or path."""
