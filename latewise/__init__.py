"""latewise: shipment-lateness analytics on Spark.

The package answers two questions about an order-line table: which factors
drive late deliveries, and which upcoming shipments are likely to be late.
It is organised as plain DataFrame -> DataFrame functions:

* ``functions`` - column expressions shared by every report (lateness flags,
  exact half-up ratios, calendar keys, weather buckets, text parsing).
* ``sources`` - readers and writers for the stored tables and raw exports.
* ``operators`` - the reports, diagnostics, enrichment and cleaning steps.
* ``plans`` - runnable jobs that read a folder of tables, run an operator
  and, where the job stores something, write it.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
