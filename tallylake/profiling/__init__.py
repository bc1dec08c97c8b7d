"""Table and column profiling, storage recommendations and exploratory data analysis."""
