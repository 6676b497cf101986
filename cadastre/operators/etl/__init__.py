"""Reports on the ETL catalog, scheduled jobs and package executions."""
