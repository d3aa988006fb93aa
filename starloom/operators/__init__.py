"""Relational building blocks composed by the jobs in ``starloom.plans``."""
