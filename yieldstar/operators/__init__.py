"""Lazy DataFrame operators over the farm-yield star schema."""
