"""Reports and assessments based on system catalogs across the database estate."""
