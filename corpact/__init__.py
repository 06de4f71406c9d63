"""Corporate-action analytics on daily stock prices, built on Spark DataFrames.

The package turns raw daily bars and dividend / bonus-share records into
action-adjusted prices and returns, audits the records against a vendor's
adjusted price series, and merges vendor record snapshots into the stored
records.  Every operator works on all tickers at once; per-ticker ordering is
expressed with window functions partitioned by ticker, never with driver loops.

Layout:

* ``corpact.sources``   - typed readers and writers (Parquet tables, GBK text files)
* ``corpact.functions`` - column expressions (NaN handling, date parsing, price maths)
* ``corpact.operators`` - DataFrame -> DataFrame transformations
* ``corpact.plans``     - runnable jobs over a folder of tables
* ``corpact.streaming`` - Structured Streaming variants of the jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
