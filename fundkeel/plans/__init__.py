"""Multi-step jobs: the warehouse build and the end-to-end pipeline from source extracts to the scorecard."""
