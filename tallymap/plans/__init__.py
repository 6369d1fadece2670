"""End-to-end batch jobs that read inputs, chain operators and publish outputs."""
