"""tallyho: de-duplicate pooled pet-dog records and turn register counts and
abundance-model draws into per-area population estimates, as Spark jobs.

Layout:
  sources/    readers and writers (Parquet tables, lossless CSV, lookups)
  functions/  column expressions (number parsing, link functions, log-densities)
  operators/  reusable DataFrame -> DataFrame operators (ranks, grids,
              connected components, de-duplication phases, draw summaries)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
