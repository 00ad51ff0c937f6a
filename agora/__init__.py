"""Agora: Spark jobs for social-graph, review, movie-rating and post-stream analytics.

Modules:
  sources    parse raw delimited lines and post objects into typed DataFrames
  functions  column expressions (text splitting, sentiment scoring, keyword matching)
  operators  DataFrame-to-DataFrame building blocks (graph, reviews, ratings, clusters, posts)
  plans      end-to-end batch jobs: read tables, compute, write tables and reports
  streaming  Structured Streaming jobs over the post stream
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
