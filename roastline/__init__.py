"""roastline: a coffee retailer's data model, audits and reports on Apache Spark.

The library turns three wide, text-only feeds (``catalogue``, ``trolley`` and
``posts``) into a typed 16-table retail model, audits that model's keys and
business rules, reports best sellers by month and by country, compares
suppliers, places restocking orders and moves deleted clients' purchases and
reviews to guest tables, in batch or from a stream.

Every operator is a pure DataFrame-in, DataFrame-out function; the jobs in
:mod:`roastline.plans.jobs` wire them to Parquet inputs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
