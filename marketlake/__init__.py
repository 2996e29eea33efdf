"""Marketplace lakehouse on Spark.

Raw marketplace exports (bronze) are cleaned into a star schema of four
dimensions and three facts (silver), from which eight KPI marts (gold) and a
set of operational, quality, geographic, streaming and model-based reports are
computed. Every job is a DataFrame plan: Catalyst chooses joins, pushes
filters into the Parquet scans and plans partial aggregation; nothing is
collected to the driver.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
