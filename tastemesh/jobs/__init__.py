"""Batch jobs that read input files and write to an output directory. Safe to rerun if interrupted."""
