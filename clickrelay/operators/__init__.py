"""Table transforms shared by batch jobs and streams."""
