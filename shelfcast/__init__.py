"""shelfcast: demand analytics for online retail, written as Spark DataFrame jobs.

The package turns raw shop, marketplace, advertising, web-analytics, e-mail and
planning exports into a dense product-by-day panel, segments the products,
forecasts quantiles of daily demand, breaks bundles into components, projects
stock-outs and return on ad spend, and scores forecasts.

Layout:

- ``sources``    readers and writers (Parquet tables, JDBC, CSV, snapshot tables)
- ``functions``  column expressions (identifier cleaning, number repair, metrics)
- ``operators``  ``DataFrame -> DataFrame`` building blocks, grouped by domain
- ``plans``      named jobs that read the raw tables and assemble operators
- ``streaming``  incremental and streaming state maintenance
"""

from shelfcast.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
