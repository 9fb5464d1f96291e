"""carrel: Spark jobs for study-space booking data.

The package turns the operational tables of a room-booking service (accounts,
registration requests, the resource catalog, policies, bookings, the booking
event feed, the audit trail and setup-run logs) into DataFrame jobs that run
the same way on a laptop and on a large cluster.

Layout:
  sources/    reading tables with declared schemas, writing results, replaying
              a table as a file stream
  functions/  Column-level helpers (text normalisation, time buckets, arrays,
              distributed ordinals)
  operators/  DataFrame -> DataFrame building blocks, grouped by domain
  plans/      named jobs of (spark, base_dir) that read the tables, run the
              operators and, where the job calls for it, write results
  streaming/  Structured Streaming jobs over the booking feed and audit queue
"""

__version__ = "0.1.0"
