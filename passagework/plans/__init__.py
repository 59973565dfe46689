"""End-to-end pipelines that combine operators with their input and output tables and folders."""
