"""End-to-end jobs: the archive-line jobs, archiving, loading and merging the store."""
