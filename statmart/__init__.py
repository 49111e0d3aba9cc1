"""statmart: weekly sports-statistics feeds turned into tested reporting tables on Spark.

The package is organised by the kind of work it does:

* ``statmart.sources``   reading and writing: API payloads, landed CSV, versioned tables.
* ``statmart.functions`` column expressions (rates, names, exact rounding, CSV fields).
* ``statmart.operators`` generic DataFrame -> DataFrame operators (keep-first, checks,
  incremental merge, type-2 history, grouped summaries).
* ``statmart.plans``     the basketball models composed from the operators.
* ``statmart.streaming`` Structured Streaming jobs over landed files and weekly loads.
"""

__version__ = "0.1.0"
