"""crankset: load, clean, check and report on a bicycle retailer's order data with Spark.

The package is organised as

* ``sources``   -- reading the raw tables and parsing catalogue CSV exports,
* ``functions`` -- column expressions shared by the jobs (ages, date windows, CSV fields),
* ``operators`` -- reusable data-quality and deduplication operators,
* ``plans``     -- the reports, the load-clean-publish pipeline and runnable jobs,
* ``streaming`` -- incremental ingestion of catalogue exports.

Everything is plain DataFrame code: Catalyst plans it, nothing is collected to the driver.
"""

__version__ = "0.1.0"
