"""DataFrame-to-DataFrame operators: standardize, validate, summarize, profile."""
