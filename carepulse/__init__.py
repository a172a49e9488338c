"""carepulse: hospital-visit analytics on Spark.

Loads delivered CSV extracts into a validated star of visits and seven lookup
tables, and answers profiling, headline, breakdown, ranking, trend, share,
segmentation and reporting questions over it with DataFrame jobs.
"""
