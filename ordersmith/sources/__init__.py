"""Reading landing tables and stored outputs, and guarding inputs."""
