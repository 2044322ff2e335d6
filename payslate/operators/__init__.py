"""Reusable DataFrame transformations. They take their inputs as arguments and do not write to any sink."""
