"""likewise: similar-item search and rating prediction on Spark DataFrames.

The library finds items with alike audiences (exact and min-wise-hashed
Jaccard, random-hyperplane cosine), predicts held-out ratings with user- and
item-based Pearson neighbourhoods and with ALS matrix factorisation, scores
predictions (RMSE, error histograms, precision and recall), and loads and
maintains the rating and viewing tables those jobs read, in batch and as
Structured Streaming jobs.

Layout:
  sources    readers and writers (parquet tables, CSV rating files, sorted text sinks)
  functions  column expressions (portable hashes, Pearson from sums, fold, error buckets)
  operators  DataFrame-in, DataFrame-out building blocks
  plans      end-to-end jobs over a folder of tables
  streaming  incremental versions of the load and aggregation jobs
"""

__version__ = "0.1.0"
