"""Row-level expressions using only built-in Spark SQL functions, so no Python runs on executors."""
