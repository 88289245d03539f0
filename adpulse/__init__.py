"""adpulse: ad-analytics jobs on Spark DataFrames.

Hourly impression reports, interaction click cleaning, relational queries,
text statistics, document ingestion with keyed upserts, streaming counts and
message topics, and MLlib text classification.  Every job is a function that
takes and returns DataFrames, so Catalyst plans the whole job at once.
"""

__version__ = "0.1.0"
