"""strata: a PySpark warehouse toolkit for nested curriculum snapshots.

It lands raw API responses, shreds nested plan documents into relational
entity tables, keeps type-2 history between snapshot runs, measures data
quality, and loads a staging -> detail -> mart warehouse. Generic operators
live in ``strata.operators`` / ``strata.functions`` / ``strata.sources``;
the curriculum jobs composed from them live in ``strata.plans`` and
``strata.streaming``.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming", "session"]
