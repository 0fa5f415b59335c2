"""kassenbuch: turn bank statement exports into investment ledgers and return reports on Spark.

The package is organised by role:

* ``functions`` - column expressions (German dates and money, match keys, simple return).
* ``sources``   - readers for statement uploads, landed statement rows, rules and accounts.
* ``operators`` - DataFrame-to-DataFrame building blocks (matching, typing, rejection, sequences).
* ``plans``     - the named jobs, each a function of ``(spark, tables_dir)``.
* ``sinks``     - single-file CSV export and table writers.
* ``streaming`` - Structured Streaming versions of the ledger and totals jobs.
"""

from kassenbuch.format import StatementFormat, DEFAULT_FORMAT

__all__ = ["StatementFormat", "DEFAULT_FORMAT"]
