"""Declarative data quality checks: suites, check registries and the quality gate that uses their results."""
