"""Jobs that read, transform and publish."""
