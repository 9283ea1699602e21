"""Tallyhouse: a retail data warehouse with a built-in data-quality audit, on Apache Spark.

The main entry point is :func:`run_load`, which stages, cleanses and audits raw source tables, then builds
a star schema and three data marts. The README lists the other jobs.
"""

from tallyhouse.entity import AuditRule, Entity, Field, Verdict
from tallyhouse.plans.load import Load, run_load
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.run import Run
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import Extract

__all__ = [
    "AuditRule",
    "Entity",
    "Extract",
    "Field",
    "Load",
    "Run",
    "Verdict",
    "Warehouse",
    "build_session",
    "run_load",
]
