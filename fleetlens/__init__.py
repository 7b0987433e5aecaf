"""fleetlens: delivery and fleet operations analytics on Spark DataFrames.

The library reads order, driver, hub and vehicle tables, profiles and cleans
them, builds enriched tables, and answers operational questions (hub
scorecards, monthly trends, delay root causes, driver leaderboards, vehicle
risk, executive KPIs, distributions and statistics) as lazy DataFrame plans.

Layout:
    functions/  column expressions: rounding, calendar, parsing, binning,
                distributed ranking and statistics helpers
    sources/    readers and writers: project tables, raw UTF-16 order files,
                CSV export, JDBC publishing, versioned table folders
    operators/  DataFrame -> DataFrame building blocks (cleaning, enrichment,
                profiling, analyses, statistics, order feed)
    plans/      the business reports and the dataset-level jobs that load the
                tables from a folder and run one question end to end
    streaming/  Structured Streaming jobs over the landed order feed
"""

__version__ = "0.1.0"
