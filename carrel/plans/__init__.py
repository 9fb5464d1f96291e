"""Named jobs.  Each job is a function of (spark, base_dir) that reads the
domain tables under ``base_dir``, runs the operators with the job's parameters,
writes any tables the job is meant to produce under the session's shared work
area, and returns its result as a DataFrame.

Where a job's result can be stated in SQL, the module holds that SQL next to the
job as ``<JOB>_SQL``; it reads the same tables registered as views under their
names and is used to test the job.
"""
