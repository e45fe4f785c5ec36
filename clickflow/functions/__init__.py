"""Column expressions and SQL-callable functions shared by the jobs."""
