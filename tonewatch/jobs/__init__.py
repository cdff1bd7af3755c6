"""End-to-end pipeline jobs. Each takes paths and table names and reads the output of upstream jobs."""
