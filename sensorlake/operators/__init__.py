"""Reusable DataFrame operators, parameterised by column name."""
