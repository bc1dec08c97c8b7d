"""Account feeds: delimited and JSON files from many providers, with varying headers and data quality issues."""
