"""Column expressions and small value helpers shared by operators and jobs."""
