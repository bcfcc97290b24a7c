"""Multi-step jobs that write tables, models and reports to an output folder."""
