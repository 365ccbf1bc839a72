"""Multi-stage pipelines that run against a single store."""
