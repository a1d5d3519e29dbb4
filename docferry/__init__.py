"""docferry: move document-store exports into relational tables with Spark.

The package reads exports of document collections (one row per document
version), flattens them into typed tables, merges change windows into those
tables under per-table conflict rules, checks keys and constraints, repairs
tables that break them and reconciles source and target counts.

Layout:
    functions/  scalar column helpers (time parsing, content identifiers)
    sources/    document exports, CSV extracts and the run store
    operators/  DataFrame -> DataFrame building blocks
    plans/      multi-table jobs (full load, incremental merge, catch-up, retrofit)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
