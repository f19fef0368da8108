"""Composed jobs: the layered refresh, warehouse loads and the named report jobs."""
