"""chargewise: capacity cost allocation (chargeback) as Spark DataFrame jobs.

The package turns metering extracts, billing lines and documentation pages
into daily usage, storage and billing facts, an operation-to-meter mapping
and daily unit rates, and prices consumption per capacity, workspace, item,
operation and day.

Layout:
  functions/  scalar Column helpers (key normalisation, dates, rates)
  sources/    typed readers of the raw tables, HTML and JSON extraction, sinks
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      end-to-end queries and jobs over a folder of tables
  streaming/  Structured Streaming ingest of the landing tables
"""

__version__ = "0.1.0"
