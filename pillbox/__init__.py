"""pillbox: Spark jobs for a chat-driven pharmacy shop.

The library turns the shop's database snapshots, its REST change-request log, its
raw chat webhook log, its service telemetry and its upload manifest into reports,
data-quality findings, new snapshots, outbound messages and activity feeds.

Every operator takes DataFrames and returns DataFrames; the jobs in
``pillbox.plans.jobs`` read the stored tables from a folder and call them.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
