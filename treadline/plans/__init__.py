"""Multi-step jobs that read tables or files and write their results to an output directory."""
