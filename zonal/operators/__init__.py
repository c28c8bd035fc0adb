"""DataFrame-in, DataFrame-out operators: cleaning, seeding, assignment,
fitting, profiling, auditing and approximate summaries."""
