"""Multi-step jobs: training, scoring, reports, and entry points over a folder of tables."""
