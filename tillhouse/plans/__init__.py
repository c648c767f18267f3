"""Multi-step pipelines that build and maintain the warehouse tables."""
