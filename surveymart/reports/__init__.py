"""Reports and exports for school staff, built from the star schema and the submission archive."""
