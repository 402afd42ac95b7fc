"""Daily warehouse jobs for a fleet of karaoke machines, written as Spark DataFrame plans.

The package turns raw client logs into day-partitioned play tables, cleans the song catalog,
computes per-song play features and heat rankings, merges machine data from two source
systems, and offers streaming, approximate and learning variants of the same reports.

Layout:
    functions/  Column expressions (log lines, payloads, catalog cleaning, heat score, days).
    operators/  DataFrame -> DataFrame steps; no I/O.
    sources/    Reading the raw tables and writing warehouse tables, exports and JDBC.
    plans/      Runnable jobs: read tables, call operators, write results.
    streaming/  Structured Streaming versions of the log and play jobs.
"""
