"""End-to-end batch jobs that read and validate their inputs and publish their results."""
