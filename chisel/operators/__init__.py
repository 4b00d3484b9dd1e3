"""General operators over DataFrames: relational, aggregate, ordering, sequence, sampling, user logic."""
