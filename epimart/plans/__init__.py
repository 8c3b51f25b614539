"""Multi-step warehouse jobs: build, refresh, quality checks and export."""
