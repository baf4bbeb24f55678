"""loomspark: Spark-native data work around predictive models.

Event logs, sensor readings, text and dialogues become point-in-time labels
and features; encoders and models are fitted on development rows only; scores,
recommendations, search datasets and metrics come out as DataFrames.

Layout:
    functions/  column-level helpers (seeded hashing, calendar arithmetic,
                distributed order statistics)
    sources/    readers and writers for the raw tables
    operators/  generic DataFrame -> DataFrame operators, grouped by capability
    plans/      named jobs over the raw tables, each a function (spark, base_dir)
    streaming/  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
