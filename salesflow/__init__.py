"""salesflow: typed ingestion, rule-based validation, sales summaries and
table publishing for landed retail invoice feeds, on Spark DataFrames."""

__version__ = "0.1.0"
