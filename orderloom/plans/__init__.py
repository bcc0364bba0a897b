"""Multi-job pipelines that are safe to rerun after a failure at any step."""
