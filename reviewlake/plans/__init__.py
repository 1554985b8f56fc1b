"""Multi-step jobs: extract, validate, transform and publish."""
