"""lendwise: lending-book analytics as Spark DataFrame jobs.

The package turns five tables of a consumer-lending book (users, loans,
repayments, account transactions and support tickets) plus two raw inputs
(balance adjustments and daily repayment files) into reports, audits,
cleaned snapshots and continuously maintained streaming results.

Layout:

* ``sources``   declared schemas, table readers and snapshot writers
* ``functions`` reusable column expressions (labels, ratios, text repair)
* ``operators`` DataFrame -> DataFrame transformations, one per report
* ``plans``     runnable jobs: read the tables under a folder, run an
                operator with its default parameters, persist when asked
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
