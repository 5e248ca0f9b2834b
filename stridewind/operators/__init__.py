"""General-purpose DataFrame operators that Spark lacks, or whose built-in versions stall on skewed keys."""
