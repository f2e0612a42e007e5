"""Readers for the raw tables, the generated calendar and the table writers."""
