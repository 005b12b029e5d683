"""DataFrame -> DataFrame building blocks of the project's jobs."""
