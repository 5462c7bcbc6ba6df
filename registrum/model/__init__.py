"""Declarative data model: table schemas, keys, constraints and the academic calendar."""
