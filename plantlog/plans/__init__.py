"""Multi-step jobs that read and write stores and output folders."""
