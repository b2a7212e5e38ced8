"""File-based batch jobs. Each job fails rather than overwrite existing output."""
