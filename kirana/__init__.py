"""kirana: a retail star-schema warehouse built on Spark DataFrames.

The package turns raw staging exports (sales, customers, products, stores,
promotions and a state-to-region map) into a calendar, customer, product,
store and promotion dimension around a sales fact, checks data quality,
keeps type-2 customer history and answers business questions over the star.

Layout:
    sources/    typed reads of staging tables and writers of warehouse tables
    functions/  column expressions: rounding, measures, calendar, text cleaning
    operators/  surrogate keys, dimension and fact builders, lookups, quality
                checks and type-2 history
    plans/      semantic views, analytic queries, console and dashboard reports
    jobs/       end-to-end loads: ingest, default and strict builds, increments,
                view publishing and report export
    streaming/  Structured Streaming loads of the fact, daily view, quality
                counts and customer history
    queries     one function per named query, taking (spark, staging folder)
    schemas     declared schemas of staging and warehouse tables
    session     checkpoint folder handling and recommended settings
"""

__version__ = "0.1.0"
