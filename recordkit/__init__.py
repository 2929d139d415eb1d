"""recordkit: candidate-profile and job-status tables as Spark DataFrame jobs.

The library keeps a profile table and a job-status table, applies inserts,
updates and deletes in bulk or from a stream with one outcome per request,
and answers e-mail lookups and searchable, sorted, paged listings.  Every
operator is a plain function over DataFrames built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst plans the work and
it scales with the cluster.
"""

__version__ = "0.1.0"
