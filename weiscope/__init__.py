"""weiscope: analytics over public-blockchain ledger exports, built on Spark DataFrames.

The package turns raw ledger exports (transactions, blocks, contracts and a list of
reported scam addresses) into typed tables and answers questions about them: how
activity, value and gas prices move month by month, which contracts and miners
dominate, how blocks and forks behave, where scam proceeds go.  Every job is a
declarative DataFrame plan, so Spark's optimizer prunes columns, pushes filters to
the Parquet scan and aggregates partially before each shuffle.

Layout:
  schemas      explicit table schemas (nothing is inferred)
  functions/   column expressions: calendar keys, strict number parsing, line splitting
  sources/     table readers, raw-line ingest, result writers
  operators/   reusable DataFrame operators: top-k, fork windows, quantiles, graph search
  plans/       the analyses themselves, one function per question
  streaming/   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
